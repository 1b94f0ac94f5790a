WITH answers AS (
  SELECT DISTINCT * FROM grouped_claims WHERE claimprocessedflag = 0
), visits AS (
  SELECT *, generate_subscripts(string_split(visittotalpayment, ';'), 1)::INT AS visit_no
  FROM answers
), lines AS (
  SELECT result_id, n, string_split(itemvisitid, ';')[n] AS visit,
         string_split(itemfinalgroup, ';')[n] AS finalgroup,
         string_split(medicalrecordnumber, ';')[n] AS key,
         try_cast(regexp_extract(string_split(itemadjustedgroupweight, ';')[n],
                                 '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 4)) AS weight
  FROM (SELECT *, generate_subscripts(string_split(itemvisitid, ';'), 1) AS n FROM answers)
), by_visit AS (
  SELECT result_id, visit, count(*) AS line_count,
         first(finalgroup ORDER BY weight DESC, n) FILTER (weight IS NOT NULL) AS main_group,
         first(key ORDER BY weight DESC, n) FILTER (weight IS NOT NULL) AS main_key
  FROM lines
  GROUP BY result_id, visit
)
SELECT visits.result_id, visit_no, patientid, coalesce(line_count, 0)::INT AS line_count,
       try_cast(regexp_extract(string_split(visitadjustedgroupweight, ';')[visit_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 4)) AS weight,
       try_cast(regexp_extract(string_split(visittotalpayment, ';')[visit_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS payment,
       main_group, main_key
FROM visits
LEFT JOIN by_visit ON by_visit.result_id = visits.result_id AND visit = visit_no::VARCHAR
