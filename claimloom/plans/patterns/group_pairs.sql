WITH listed AS (
  SELECT result_id, unnest(string_split(itemvisitid, ';')) AS visit,
         unnest(string_split(itemfinalgroup, ';')) AS code
  FROM grouped_claims
  WHERE claimprocessedflag = 0
), in_visits AS (
  SELECT *, count(*) OVER (PARTITION BY code) AS visits
  FROM (SELECT DISTINCT * FROM listed WHERE visit <> '' AND code NOT IN ('', '0', '999'))
)
SELECT a.code AS group_a, b.code AS group_b, count(*) AS visit_count,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT (result_id, visit)) FROM in_visits) / (a.visits * b.visits)
         AS lift
FROM in_visits AS a
JOIN in_visits AS b USING (result_id, visit)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.visits, b.visits
HAVING count(*) >= 5
