WITH spend AS (
  SELECT year(fromdate)::INT AS service_year, member_id, sum(paid)::DECIMAL(22, 2) AS paid
  FROM claim_lines
  WHERE member_id <> 'UNMATCHED' AND fromdate IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, rank() OVER costliest AS place,
       ceil(100 * place / count(*) OVER (PARTITION BY service_year))::INT AS top_percent,
       (sum(paid) OVER costliest)::DOUBLE / sum(paid) OVER (PARTITION BY service_year)
         AS cumulative_share
FROM spend
WHERE paid > 0
WINDOW costliest AS (PARTITION BY service_year ORDER BY paid DESC)
