WITH services AS (
  SELECT *, icddiag1[:3] AS diagnosis_family,
         fromdate - lag(fromdate) OVER (PARTITION BY member_id, icddiag1[:3] ORDER BY fromdate) AS gap
  FROM claim_lines
  WHERE member_id <> 'UNMATCHED' AND fromdate IS NOT NULL AND icddiag1 <> ''
), numbered AS (
  SELECT *, 1 + count(*) FILTER (gap > 30) OVER (
              PARTITION BY member_id, diagnosis_family ORDER BY fromdate) AS episode
  FROM services
)
SELECT member_id, diagnosis_family, episode::INT AS episode_no,
       min(fromdate) AS first_day, max(fromdate) AS last_day, count(*) AS line_count,
       count(DISTINCT claimid) AS claim_count, count(DISTINCT providerid) AS provider_count,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
FROM numbered
GROUP BY 1, 2, 3
