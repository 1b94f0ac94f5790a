WITH lines AS (
  SELECT * FROM ${grouped_lines} WHERE member_id <> 'UNMATCHED' AND fromdate IS NOT NULL
), cases AS (
  SELECT DISTINCT member_id, fromdate, finalgroup
  FROM lines
  JOIN group_codes USING (finalgroup)
  WHERE line_class LIKE 'O%' AND finalgrouptype = '2'
), waits AS (
  SELECT finalgroup, (
           SELECT min(lines.fromdate - cases.fromdate) FROM lines
           WHERE lines.member_id = cases.member_id AND (pos = '23' OR line_class LIKE 'I%')
             AND lines.fromdate - cases.fromdate BETWEEN 1 AND 30) AS wait
  FROM cases
)
SELECT finalgroup, count(*) AS case_count, count(wait) AS return_count,
       count(wait) / count(*) AS return_rate, avg(wait) AS mean_days
FROM waits
GROUP BY finalgroup
