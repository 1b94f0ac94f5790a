WITH limits AS (
  SELECT layout_name AS field_name, width, slots
  FROM ${parse_layouts}
  WHERE stem = 'request'
  QUALIFY row_number() OVER (PARTITION BY layout_name ORDER BY field_no) = 1
), texts AS (
  SELECT submission_id,
         if(typeof(COLUMNS(* EXCLUDE (submission_id))) = 'VARCHAR',
            COLUMNS(* EXCLUDE (submission_id))::VARCHAR, NULL)
  FROM submitted_claims
), cells AS (
  SELECT *, if(slots > 1, string_split(text, ';'), [text]) AS items
  FROM (SELECT * FROM texts UNPIVOT (text FOR field_name IN (COLUMNS(* EXCLUDE (submission_id)))))
  JOIN limits USING (field_name)
), measured AS (
  SELECT submission_id, field_name, unnest(['too_many_items', 'too_wide']) AS problem,
         unnest([len(items), list_max([length(item) FOR item IN items])])::INT AS observed,
         unnest([slots, width]) AS maximum
  FROM cells
)
SELECT * FROM measured WHERE observed > maximum
