WITH layouts AS (
  SELECT file_name[:-5] AS stem, lower(trim(p[1])) AS layout_name,
         (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS field_no,
         p[4] = '1' AS is_input, p[5] = '1' AS is_output,
         p[15]::INT AS start_at, p[16]::INT AS width, p[17]::INT AS slots
  FROM (SELECT *, string_split(line_text, ':') AS p FROM spec_lines)
  WHERE file_name LIKE '%.dic' AND len(p) = 27 AND lower(trim(p[1])) <> 'newline'
    AND regexp_full_match(array_to_string(p[15:17], ':'), '[0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}')
), declared AS (
  SELECT file_name[:-5] AS stem, lower(trim(split_part(line_text, ',', 1))) AS declared_name,
         (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS field_no
  FROM spec_lines
  WHERE file_name LIKE '%.csv' AND line_no > 1 AND regexp_matches(line_text, '\S')
)
SELECT stem, field_no, layout_name, declared_name, is_input, is_output, start_at, width, slots,
       start_at + width::BIGINT * slots - 1 AS end_at,
       coalesce(layout_name = declared_name, false) AS agrees
FROM layouts
FULL JOIN declared USING (stem, field_no)
