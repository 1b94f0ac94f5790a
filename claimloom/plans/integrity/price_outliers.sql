WITH priced AS (
  SELECT sequencenumber, providerid, hcpcs,
         (((allowed * 2000)::BIGINT + (units * 10)::BIGINT) // (units * 20)::BIGINT * 0.01)
           ::DECIMAL(22, 2) AS unit_price
  FROM claim_lines
  WHERE hcpcs IS NOT NULL AND allowed > 0 AND units > 0
), sorted AS (
  SELECT hcpcs, list(unit_price ORDER BY unit_price) AS prices, count(*) AS n
  FROM priced
  GROUP BY hcpcs
), usual AS (
  SELECT hcpcs, prices[(n + 3) // 4] AS lower_quartile, prices[(n + 1) // 2] AS median_price,
         prices[(3 * n + 3) // 4] AS upper_quartile
  FROM sorted
  WHERE n >= 20
)
SELECT *
FROM priced
JOIN usual USING (hcpcs)
WHERE unit_price > upper_quartile + 3 * (upper_quartile - lower_quartile)
