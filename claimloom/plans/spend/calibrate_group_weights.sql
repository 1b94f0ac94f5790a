WITH RECURSIVE passes AS (
  SELECT 0 AS pass, providerid, finalgroup, billed::DOUBLE AS billed, 1::DOUBLE AS weight
  FROM ${grouped_lines}
  WHERE billed > 0 AND providerid IS NOT NULL AND finalgroup NOT IN ('0', '999')
  UNION ALL
  SELECT pass + 1, providerid, finalgroup, billed, avg(billed / level) OVER (PARTITION BY finalgroup)
  FROM (
    SELECT *, sum(billed) OVER provider / sum(weight) OVER provider AS level
    FROM passes
    WHERE pass < 10
    WINDOW provider AS (PARTITION BY providerid)
  )
)
SELECT finalgroup, count(*) AS line_count, count(DISTINCT providerid) AS provider_count,
       any_value(weight) AS weight
FROM passes
WHERE pass = 10
GROUP BY finalgroup
