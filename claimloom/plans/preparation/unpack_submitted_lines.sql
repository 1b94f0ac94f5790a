SELECT submission_id, item_no,
       nullif(string_split(medicalrecordnumber, ';')[item_no], '') AS sequencenumber, patientid,
       nullif(nullif(string_split(procedurehcpcs, ';')[item_no], ''), 'XX') AS hcpcs,
       nullif(string_split(itemmodifier1, ';')[item_no], '') AS modifier,
       nullif(string_split(itemmodifier2, ';')[item_no], '') AS modifier2,
       nullif(string_split(itemrevenuecode, ';')[item_no], '') AS revcode,
       nullif(string_split(itemplaceofservice, ';')[item_no], '') AS pos,
       try_cast(regexp_extract(string_split(itemunitsofservice, ';')[item_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(9, 1)) AS units,
       try_cast(regexp_extract(string_split(itemcharges, ';')[item_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS charge,
       try_cast(regexp_extract(replace(string_split(itemservicedate, ';')[item_no], '0000-', 'none'),
                               '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS fromdate,
       CASE string_split(itemprofessionalserviceflag, ';')[item_no]
         WHEN '1' THEN true WHEN '0' THEN false END AS professional
FROM (
  SELECT *, generate_subscripts(string_split(medicalrecordnumber, ';'), 1)::INT AS item_no
  FROM submitted_claims
  WHERE medicalrecordnumber <> ''
)
