WITH codes AS (
  SELECT coalesce(hcpcs, 'XX') AS hcpcs, count(*) FILTER (finalgroup = '999') AS unassigned_lines,
         coalesce(sum(paid) FILTER (finalgroup = '999'), 0)::DECIMAL(22, 2) AS unassigned_paid,
         count(DISTINCT providerid) FILTER (finalgroup = '999') AS provider_count,
         unassigned_lines / count(*) AS unassigned_share
  FROM ${grouped_lines}
  WHERE finalgroup <> '0'
  GROUP BY 1
)
SELECT codes.*, rule.finalgroup AS suggested_group
FROM codes
LEFT JOIN procedure_groups AS rule ON rule.hcpcs = translate(
  trim(codes.hcpcs, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE unassigned_lines > 0
