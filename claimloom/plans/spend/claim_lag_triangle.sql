WITH lines AS (
  SELECT paid, date_trunc('month', fromdate)::DATE AS service_month,
         date_trunc('month', timezone('UTC', received_at))::DATE AS received_month,
         date_diff('month', service_month, received_month) AS lag_months
  FROM claim_lines
  WHERE lag_months >= 0
), grid AS (
  SELECT service_month, unnest(generate_series(
           0, date_diff('month', service_month, (SELECT max(received_month) FROM lines))))::INT
           AS lag_months
  FROM (SELECT DISTINCT service_month FROM lines)
), cells AS (
  SELECT service_month, grid.lag_months, coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
  FROM grid
  LEFT JOIN lines USING (service_month, lag_months)
  GROUP BY 1, 2
), triangle AS (
  SELECT *, (sum(paid) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(22, 2)
              AS paid_to_date
  FROM cells
), factors AS (
  SELECT cell.lag_months,
         sum(later.paid_to_date)::DOUBLE / nullif(sum(cell.paid_to_date), 0) AS development_factor
  FROM triangle AS cell
  JOIN triangle AS later
    ON later.service_month = cell.service_month AND later.lag_months = cell.lag_months + 1
  GROUP BY 1
)
SELECT * FROM triangle LEFT JOIN factors USING (lag_months)
