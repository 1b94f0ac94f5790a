WITH RECURSIVE posts AS (
  SELECT DISTINCT providerid, operating_id
  FROM claim_lines
  WHERE providerid IS NOT NULL AND operating_id <> ''
), providers AS (
  SELECT providerid, coalesce(sum(paid), 0) AS paid
  FROM claim_lines
  WHERE providerid IS NOT NULL
  GROUP BY providerid
), reached AS (
  SELECT providerid, providerid AS origin FROM providers
  UNION
  SELECT theirs.providerid, origin
  FROM reached
  JOIN posts AS ours USING (providerid)
  JOIN posts AS theirs USING (operating_id)
  WHERE origin < theirs.providerid
)
SELECT providerid, network_id, count(*) OVER network AS network_size,
       (sum(paid) OVER network)::DECIMAL(22, 2) AS network_paid
FROM providers
JOIN (SELECT providerid, min(origin) AS network_id FROM reached GROUP BY 1) USING (providerid)
WINDOW network AS (PARTITION BY network_id)
