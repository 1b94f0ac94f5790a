-- The codes that the stand-in grouper gives each key of each submitted claim.
SELECT submission_id, item_no, sequencenumber, answered, rule.hcpcs IS NOT NULL AS known,
       if(answered, coalesce(finalgroup, '999'), '0') AS finalgroup,
       if(answered, coalesce(finalgrouptype, '8'), '0') AS finalgrouptype,
       if(answered, coalesce(finalgroupcategory, '99'), '0') AS finalgroupcategory
FROM (
  SELECT *, string_split(procedurehcpcs, ';')[item_no] AS code,
         item_no <= 450 AND birthdate IS NOT NULL AND coalesce(principaldiagnosis, '') <> ''
           AS answered
  FROM (
    SELECT submission_id, procedurehcpcs, birthdate, principaldiagnosis,
           unnest(string_split(medicalrecordnumber, ';')) AS sequencenumber,
           generate_subscripts(string_split(medicalrecordnumber, ';'), 1)::INT AS item_no
    FROM submitted_claims
    WHERE medicalrecordnumber <> ''
  )
)
LEFT JOIN procedure_groups AS rule ON rule.hcpcs = code
