WITH lines AS (
  SELECT sequencenumber, paid, coalesce(service_line, '0') AS service_line,
         date_trunc('month', fromdate)::DATE AS service_month
  FROM ${grouped_lines}
  LEFT JOIN group_codes USING (finalgroup)
  WHERE fromdate IS NOT NULL
), calendar AS (
  SELECT service_line,
         unnest(generate_series(min(service_month), max(service_month), INTERVAL 1 MONTH))::DATE
           AS service_month
  FROM lines
  GROUP BY service_line
), months AS (
  SELECT service_line, service_month, count(sequencenumber) AS line_count,
         coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
  FROM calendar
  LEFT JOIN lines USING (service_line, service_month)
  GROUP BY service_line, service_month
)
SELECT *, (sum(paid) OVER (in_time ROWS 11 PRECEDING))::DECIMAL(22, 2) AS paid_12_months,
       lag(paid, 12) OVER in_time AS paid_year_before
FROM months
WINDOW in_time AS (PARTITION BY service_line ORDER BY service_month)
