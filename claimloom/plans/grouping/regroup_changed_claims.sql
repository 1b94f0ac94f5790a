WITH lines AS ${apply_line_changes},
touched AS (
  SELECT member_id, claimid
  FROM (SELECT * FROM claim_lines UNION ALL SELECT * FROM lines)
  WHERE sequencenumber IN (SELECT sequencenumber FROM line_changes)
)
SELECT coded.*,
       EXISTS (
         SELECT 1 FROM touched
         WHERE touched.member_id IS NOT DISTINCT FROM coded.member_id
           AND touched.claimid IS NOT DISTINCT FROM coded.claimid
       ) AS regrouped
FROM ${stand_in_line_codes} AS coded
