WITH years AS (
  SELECT service_line, finalgroup, year(fromdate)::INT AS service_year,
         count(*) AS n, sum(allowed) AS total
  FROM ${grouped_lines}
  JOIN group_codes USING (finalgroup)
  WHERE allowed > 0
  GROUP BY ALL
), paired AS (
  SELECT later.service_line, later.service_year, count(*) AS group_count,
         sum(earlier.total)::DECIMAL(22, 2) AS allowed_before,
         sum(later.total)::DECIMAL(22, 2) AS allowed, sum(later.n) / sum(earlier.n) AS volume_factor,
         sum(later.n * earlier.total::DOUBLE / earlier.n) AS at_old_prices
  FROM years AS later
  JOIN years AS earlier
    ON earlier.finalgroup = later.finalgroup AND earlier.service_year = later.service_year - 1
  GROUP BY 1, 2
)
SELECT * EXCLUDE (at_old_prices), at_old_prices / allowed_before / volume_factor AS mix_factor,
       allowed / at_old_prices AS price_factor
FROM paired
