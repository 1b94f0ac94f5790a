WITH used AS (
  SELECT * FROM ${grouped_lines}
  WHERE fromdate IS NOT NULL AND member_id <> 'UNMATCHED' AND line_class[1] IN ('O', 'P')
), cases AS (
  SELECT member_id, fromdate, finalgroup, pos
  FROM used JOIN group_codes USING (finalgroup)
  WHERE allowed > 0 AND group_codes.finalgrouptype = '2'
  QUALIFY row_number() OVER (
    PARTITION BY member_id, fromdate ORDER BY allowed DESC, sequencenumber) = 1
), sites AS (
  SELECT cases.finalgroup, cases.pos, count(DISTINCT (member_id, fromdate)) AS case_count,
         coalesce(sum(allowed) FILTER (line_class[1] = 'O'), 0)::DECIMAL(22, 2) AS facility_allowed,
         coalesce(sum(allowed) FILTER (line_class[1] = 'P'), 0)::DECIMAL(22, 2)
           AS professional_allowed,
         sum(allowed)::DOUBLE / case_count AS cost_per_case
  FROM cases JOIN used USING (member_id, fromdate)
  GROUP BY cases.finalgroup, cases.pos
)
SELECT *,
       min(cost_per_case) FILTER (pos IS NOT NULL AND case_count >= 10)
         OVER (PARTITION BY finalgroup) AS lowest_cost
FROM sites
