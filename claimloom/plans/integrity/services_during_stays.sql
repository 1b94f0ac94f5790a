WITH stays AS (
  SELECT member_id, claimid AS stay_claimid,
         min(claim_fromdate) AS stay_from, max(claim_todate) AS stay_to
  FROM claim_lines
  WHERE line_class LIKE 'I%' AND claimid IS NOT NULL
  GROUP BY member_id, claimid
)
SELECT sequencenumber, member_id, fromdate, paid,
       count(*) OVER (PARTITION BY sequencenumber) AS stay_count, stay_claimid, stay_from, stay_to
FROM claim_lines
JOIN stays USING (member_id)
WHERE member_id <> 'UNMATCHED' AND line_class LIKE 'O%'
  AND fromdate > stay_from AND fromdate < stay_to
QUALIFY row_number() OVER (PARTITION BY sequencenumber ORDER BY stay_from, stay_claimid) = 1
