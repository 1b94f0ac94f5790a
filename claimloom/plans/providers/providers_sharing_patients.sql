WITH patients AS (
  SELECT *, count(*) OVER (PARTITION BY providerid) AS size
  FROM (
    SELECT DISTINCT providerid, member_id
    FROM claim_lines
    WHERE member_id <> 'UNMATCHED' AND providerid IS NOT NULL
  )
  QUALIFY size >= 3
)
SELECT a.providerid AS provider_a, b.providerid AS provider_b, count(*) AS shared_patients,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM patients AS a
JOIN patients AS b ON a.member_id = b.member_id AND a.providerid < b.providerid
GROUP BY a.providerid, b.providerid, a.size, b.size
HAVING similarity >= 0.25
