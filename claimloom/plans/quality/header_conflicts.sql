WITH cells AS (
  SELECT member_id, claimid, sequencenumber, field_name, value,
         first_value(value) OVER (
           PARTITION BY member_id, claimid, field_name ORDER BY sequencenumber) AS chosen_value
  FROM claim_lines
  UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    providerid, providerzip, billtype, dischargestatus, icdversion,
    icddiag1, icddiag2, icddiag3, icddiag4, icddiag5, poa1, poa2, poa3, poa4, poa5))
)
SELECT member_id, claimid, field_name, count(DISTINCT [value]) AS distinct_values, chosen_value,
       first(value ORDER BY sequencenumber) FILTER (value IS NOT NULL) AS first_filled,
       count(*) FILTER (value IS DISTINCT FROM chosen_value) AS differing_lines
FROM cells
GROUP BY member_id, claimid, field_name, chosen_value
HAVING differing_lines > 0
