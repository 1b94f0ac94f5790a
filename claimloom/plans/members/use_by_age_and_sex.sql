WITH lines AS (
  SELECT member_id, year(fromdate)::INT AS service_year, coalesce(service_line, '0') AS service_line,
         paid
  FROM ${grouped_lines}
  LEFT JOIN group_codes USING (finalgroup)
  WHERE fromdate IS NOT NULL
), member_years AS (
  SELECT member_id, service_year, if(gender IN ('F', 'M'), gender, 'U') AS sex,
         floor((make_date(service_year, 12, 31) - dob) / 365.25) AS age,
         CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN '0-17'
              WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band
  FROM (
    SELECT DISTINCT *, unnest((SELECT list(DISTINCT service_year) FROM lines)) AS service_year
    FROM members)
), cohorts AS (
  SELECT *, count(*) OVER (PARTITION BY service_year, age_band, sex) AS member_count
  FROM member_years
)
SELECT service_year, age_band, sex, service_line, member_count,
       count(DISTINCT member_id) AS user_count, 1000 * count(*) / member_count AS lines_per_1000,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
FROM lines
JOIN cohorts USING (member_id, service_year)
GROUP BY service_year, age_band, sex, service_line, member_count
