WITH RECURSIVE priors AS (
  SELECT member_id, claimid, prior_claimid
  FROM claim_replacements
  WHERE member_id IS NOT NULL AND claimid IS NOT NULL AND prior_claimid IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY member_id, claimid ORDER BY noticed_at DESC, notice_id DESC) = 1
), claims AS (
  SELECT member_id, claimid FROM priors UNION SELECT member_id, prior_claimid FROM priors
), descended AS (
  SELECT member_id, claimid, claimid AS original_claimid, 0 AS depth
  FROM claims ANTI JOIN priors USING (member_id, claimid)
  UNION ALL
  SELECT priors.member_id, priors.claimid, original_claimid, depth + 1
  FROM descended
  JOIN priors ON priors.member_id = descended.member_id AND prior_claimid = descended.claimid
)
SELECT member_id, claimid, original_claimid, depth,
       [member_id, claimid] NOT IN (SELECT [member_id, prior_claimid] FROM priors) AS is_final
FROM claims
LEFT JOIN descended USING (member_id, claimid)
