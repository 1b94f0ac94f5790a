WITH providers AS (
  SELECT year(fromdate)::INT AS service_year, providerid, count(*) AS line_count,
         sum(allowed)::DECIMAL(22, 2) AS allowed, sum(weight)::DECIMAL(22, 4) AS total_weight
  FROM claim_lines JOIN ${newest_listings} ON key = sequencenumber::VARCHAR
  WHERE providerid IS NOT NULL AND fromdate IS NOT NULL AND allowed > 0 AND line_class[1] = 'O'
    AND claimprocessedflag = 0 AND weight IS NOT NULL
  GROUP BY ALL
  HAVING total_weight > 0
), bends AS (
  SELECT DISTINCT service_year, unnest([0.9, 1.1]) * allowed::DOUBLE / total_weight AS rate
  FROM providers
), totals AS (
  SELECT service_year, rate,
         sum(greatest(0.9 * allowed, least(1.1 * allowed, rate * total_weight))) / sum(allowed) AS share
  FROM bends JOIN providers USING (service_year)
  GROUP BY ALL
), rates AS (
  -- Between two bends the total is linear in the rate.
  SELECT service_year,
         rate - (share - 1) * (rate - lag(rate) OVER w) / (share - lag(share) OVER w) AS base_rate
  FROM totals
  WINDOW w AS (PARTITION BY service_year ORDER BY rate)
  QUALIFY share >= 1 - 1e-13 AND lag(share) OVER w < 1 - 1e-13
)
SELECT *, greatest(0.9 * allowed, least(1.1 * allowed, base_rate * total_weight)) AS payment,
       payment / allowed AS payment_ratio
FROM providers JOIN rates USING (service_year)
