WITH RECURSIVE priors AS (
  SELECT * FROM claim_replacements
  WHERE member_id IS NOT NULL AND claimid <> prior_claimid
  QUALIFY row_number() OVER (
    PARTITION BY member_id, claimid ORDER BY noticed_at DESC, notice_id DESC) = 1
), follows AS (
  SELECT member_id, claimid AS later, prior_claimid AS claimid, (noticed_at, notice_id) AS noticed
  FROM priors
  UNION
  SELECT member_id, later, prior_claimid, noticed FROM follows JOIN priors USING (member_id, claimid)
), replaced AS (
  -- A claim that others follow stays only if it follows them all in turn, and has the newest notice.
  SELECT f.member_id, f.claimid
  FROM follows f
  LEFT JOIN follows back
    ON back.member_id = f.member_id AND back.later = f.claimid AND back.claimid = f.later
  GROUP BY ALL
  HAVING count(back.later) < count(*) OR first(f.later ORDER BY f.noticed DESC) <> f.claimid
), current_lines AS (
  SELECT * FROM ${apply_line_changes} ANTI JOIN replaced USING (member_id, claimid)
), cancelled AS (
  WITH claim_lines AS (SELECT * FROM current_lines)
  SELECT unnest([sequencenumber, cancelled_line]) AS sequencenumber
  FROM ${match_reversals}
  WHERE cancelled_line IS NOT NULL
)
SELECT * FROM current_lines ANTI JOIN cancelled USING (sequencenumber)
