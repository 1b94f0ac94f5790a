SELECT window_start, count(*) AS answer_count,
       count(*) FILTER (claimprocessedflag <> 0) AS refused_count,
       refused_count / answer_count AS refused_share,
       answer_count >= 20 AND 100 * refused_count > 15 * answer_count AS alert
FROM (
  SELECT claimprocessedflag, timezone('UTC', grouped_at)::DATE - unnest(range(7))::INT AS window_start
  FROM (SELECT DISTINCT * FROM grouped_claims)
)
GROUP BY window_start
