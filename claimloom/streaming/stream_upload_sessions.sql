WITH lines AS (
  SELECT *, epoch_us(received_at)
              - epoch_us(lag(received_at) OVER (PARTITION BY providerid ORDER BY received_at)) AS pause
  FROM claim_lines
), numbered AS (
  SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (
              PARTITION BY providerid ORDER BY received_at) AS upload
  FROM lines
)
SELECT providerid, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS line_count, coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid,
       count(*) FILTER (timezone('UTC', received_at)::DATE - fromdate > 90) AS late_lines
FROM numbered
GROUP BY providerid, upload
