WITH claims AS (
  SELECT member_id, claimid, min(sequencenumber) AS first_line, min(fromdate) AS day,
         first(providerid ORDER BY sequencenumber) AS providerid,
         list_distinct(list(hcpcs)) AS procedures
  FROM claim_lines
  WHERE member_id <> 'UNMATCHED' AND claimid IS NOT NULL
  GROUP BY member_id, claimid
  HAVING count(hcpcs) > 0
), pairs AS (
  SELECT member_id, later.claimid, earlier.claimid AS earlier_claimid, earlier.first_line,
         len(list_intersect(later.procedures, earlier.procedures)) AS shared,
         len(list_distinct(later.procedures || earlier.procedures)) AS either
  FROM claims AS later
  JOIN claims AS earlier USING (member_id, providerid)
  WHERE earlier.first_line < later.first_line AND abs(later.day - earlier.day) <= 3
)
SELECT member_id, claimid,
       first(earlier_claimid ORDER BY shared / either DESC, first_line) AS earlier_claimid,
       max(shared / either) AS similarity, count(*) AS candidate_count
FROM pairs
WHERE 10 * shared >= 7 * either
GROUP BY member_id, claimid
