-- The stand-in changes nothing, so only characters that Windows-1252 lacks are lost.
SELECT submission_id, field_name, old_value,
       regexp_replace(old_value, '[^\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g')
         AS new_value
FROM (
  SELECT submission_id,
         COLUMNS(* EXCLUDE (submission_id, submitted_at, accountnumber, medicalrecordnumber))::VARCHAR
  FROM submitted_claims
)
UNPIVOT (old_value FOR field_name IN (COLUMNS(* EXCLUDE (submission_id))))
WHERE new_value <> old_value
