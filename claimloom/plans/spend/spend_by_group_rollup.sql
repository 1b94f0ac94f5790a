WITH lines AS (
  SELECT member_id, claimid, paid, allowed, finalgroup,
         coalesce(finalgrouptype, '0') AS finalgrouptype,
         coalesce(finalgroupcategory, '0') AS finalgroupcategory
  FROM ${grouped_lines}
  LEFT JOIN group_codes USING (finalgroup)
)
SELECT CASE grouping(finalgrouptype, finalgroupcategory, finalgroup)
         WHEN 0 THEN 'group' WHEN 1 THEN 'category' WHEN 3 THEN 'type' ELSE 'total' END AS grain,
       finalgrouptype, finalgroupcategory, finalgroup, count(*) AS line_count,
       count(DISTINCT [member_id, claimid]) AS claim_count, count(DISTINCT member_id) AS member_count,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid,
       coalesce(sum(allowed), 0)::DECIMAL(22, 2) AS allowed
FROM lines
GROUP BY ROLLUP (finalgrouptype, finalgroupcategory, finalgroup)
