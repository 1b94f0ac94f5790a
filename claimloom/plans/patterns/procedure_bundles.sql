WITH RECURSIVE in_visits AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY member_id, claimid, fromdate) AS visit, hcpcs
  FROM claim_lines
  WHERE hcpcs IS NOT NULL AND fromdate IS NOT NULL
), subsets AS (
  SELECT visit, [hcpcs] AS procedures FROM in_visits
  UNION ALL
  SELECT visit, list_append(procedures, hcpcs)
  FROM subsets
  JOIN in_visits USING (visit)
  WHERE len(procedures) < 4 AND hcpcs > procedures[-1]
)
SELECT procedures, len(procedures)::INT AS set_size, count(*) AS visit_count,
       count(*) / (SELECT max(visit) FROM in_visits) AS support
FROM subsets
WHERE len(procedures) > 1
GROUP BY procedures
HAVING count(*) >= 5 AND 2000 * count(*) >= (SELECT max(visit) FROM in_visits)
