WITH first_lines AS (
  SELECT * FROM claim_lines
  QUALIFY row_number() OVER (PARTITION BY member_id, claimid ORDER BY sequencenumber) = 1
), slots AS (
  SELECT member_id, claimid, icdversion, unnest([1, 2, 3, 4, 5]) AS slot,
         unnest([icddiag1, icddiag2, icddiag3, icddiag4, icddiag5]) AS diagnosis,
         unnest([poa1, poa2, poa3, poa4, poa5]) AS raw
  FROM first_lines
)
SELECT member_id, claimid, slot, diagnosis,
       CASE WHEN raw IN ('Y', 'N', 'U', 'W') THEN raw WHEN raw = '1' THEN 'Y' ELSE 'N' END AS poa,
       if(slot > 1, row_number() OVER (PARTITION BY member_id, claimid, slot > 1 ORDER BY slot),
          NULL)::INT AS secondary_no,
       slot > min(slot) OVER (PARTITION BY member_id, claimid, diagnosis) AS repeated,
       icdversion
FROM slots
WHERE diagnosis IS NOT NULL
