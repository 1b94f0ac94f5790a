WITH claims AS (
  SELECT *, string_split(medicalrecordnumber, ';') AS keys, nullif(keys[1], '') AS first_key
  FROM submitted_claims
)
SELECT first_key AS sequencenumber, 'no_birthdate' AS problem FROM claims WHERE birthdate IS NULL
UNION ALL
SELECT first_key, 'no_diagnosis' FROM claims WHERE coalesce(principaldiagnosis, '') = ''
UNION ALL
SELECT first_key, 'over_cap' FROM claims WHERE len(keys) > 450
UNION ALL
SELECT nullif(sequencenumber, ''), 'unknown_procedure'
FROM ${stand_in_submission_codes}
WHERE answered AND NOT known
