WITH RECURSIVE remaining AS (
  SELECT 0 AS cuts, finalgroup, allowed
  FROM ${grouped_lines}
  WHERE allowed > 0 AND finalgroup NOT IN ('0', '999')
  UNION ALL
  SELECT cuts + 1, finalgroup, allowed
  FROM (
    SELECT *, (n * x - total) * (n * x - total) * (n - 1) > 9 * n * (n * squares - total * total)
                AS outlying
    FROM (
      SELECT *, count(*) OVER peers AS n, sum(x) OVER peers AS total,
             sum(x * x) OVER peers AS squares
      FROM (SELECT *, (allowed * 100)::HUGEINT AS x FROM remaining)
      WINDOW peers AS (PARTITION BY finalgroup)
    )
  )
  QUALIFY bool_or(outlying) OVER (PARTITION BY finalgroup) AND NOT outlying
)
SELECT finalgroup, max(count(*)) OVER (PARTITION BY finalgroup) AS line_count,
       count(*) AS kept_lines, avg(allowed::DOUBLE) AS mean_allowed, max(allowed) AS highest_kept,
       cuts AS round_count
FROM remaining
GROUP BY finalgroup, cuts
QUALIFY cuts = max(cuts) OVER (PARTITION BY finalgroup)
