WITH listed AS ${newest_listings}
SELECT date_trunc('month', fromdate)::DATE AS service_month,
       CASE WHEN key IS NULL THEN 'not_returned'
            WHEN claimprocessedflag IS DISTINCT FROM 0 THEN 'refused'
            WHEN item_no > 450 THEN 'over_cap'
            WHEN finalgroup IS NULL OR finalgroup IN ('', '0') THEN 'no_code'
            WHEN finalgroup = '999' THEN 'unassigned'
            ELSE 'grouped' END AS outcome,
       count(*) AS line_count, coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
FROM claim_lines
LEFT JOIN listed ON key = sequencenumber::VARCHAR
GROUP BY 1, 2
UNION ALL
SELECT NULL, 'orphan', count(*), 0
FROM listed
WHERE key NOT IN (SELECT sequencenumber::VARCHAR FROM claim_lines)
HAVING count(*) > 0
