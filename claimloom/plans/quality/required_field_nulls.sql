WITH cells AS (
  SELECT *, field_name IN (
           SELECT lower(trim(split_part(line_text, ',', 1))) FROM spec_lines
           WHERE file_name = 'request.csv' AND lower(trim(split_part(line_text, ',', 3))) = 'false'
         ) AS required
  FROM (
    SELECT COLUMNS(* EXCLUDE (submitted_at))::VARCHAR FROM submitted_claims
    -- A row without an id is not counted, but lists the fields even if there are no claims.
    UNION ALL BY NAME SELECT NULL AS submission_id
  )
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (submission_id))))
), counted AS (
  SELECT field_name, required, count(submission_id) FILTER (text IS NULL) AS null_rows,
         count(submission_id) FILTER (text = '') AS empty_rows
  FROM cells
  GROUP BY field_name, required
  UNION ALL
  SELECT '*', true, count(DISTINCT submission_id) FILTER (text IS NULL),
         count(DISTINCT submission_id) FILTER (text = '')
  FROM cells
  WHERE required
)
SELECT *, NOT (required AND null_rows > 0) AS passes FROM counted
