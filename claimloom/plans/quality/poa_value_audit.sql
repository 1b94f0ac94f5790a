SELECT providerid, raw_value,
       CASE WHEN raw_value IN ('Y', 'N', 'U', 'W') THEN raw_value WHEN raw_value = '1' THEN 'Y'
            ELSE 'N' END AS recoded,
       coalesce(raw_value NOT IN ('Y', 'N', 'U', 'W', '1'), true) AS defaulted,
       count(*) AS entries, count(*) FILTER (slot = 1) AS principal_entries,
       count(*) FILTER (diagnosis IS NULL) AS without_diagnosis
FROM (
  SELECT providerid, unnest([1, 2, 3, 4, 5]) AS slot,
         unnest([poa1, poa2, poa3, poa4, poa5]) AS raw_value,
         unnest([icddiag1, icddiag2, icddiag3, icddiag4, icddiag5]) AS diagnosis
  FROM claim_lines
)
GROUP BY providerid, raw_value
