SELECT providerid, count(*) AS line_count, sum(allowed)::DECIMAL(22, 2) AS allowed,
       sum(mean) AS expected, sum(allowed)::DOUBLE / sum(mean) AS price_index
FROM (
  SELECT *, avg(allowed::DOUBLE) OVER (PARTITION BY finalgroup, year(fromdate)) AS mean
  FROM ${grouped_lines}
  WHERE allowed > 0 AND providerid IS NOT NULL AND fromdate IS NOT NULL
    AND finalgroup NOT IN ('0', '999')
)
GROUP BY providerid
