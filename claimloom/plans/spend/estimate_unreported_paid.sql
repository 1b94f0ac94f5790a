WITH triangle AS ${claim_lag_triangle},
growth AS (
  SELECT lag_months,
         product(coalesce(development_factor, 1)) OVER (ORDER BY lag_months DESC) AS ahead
  FROM (SELECT DISTINCT lag_months, development_factor FROM triangle)
)
SELECT service_month, lag_months, paid_to_date, paid_to_date * ahead AS ultimate_paid,
       paid_to_date * (ahead - 1) AS unreported_paid
FROM triangle
JOIN growth USING (lag_months)
QUALIFY lag_months = max(lag_months) OVER (PARTITION BY service_month)
