WITH lists AS (
  SELECT submission_id,
         string_agg(finalgroup, ';' ORDER BY item_no) AS itemfinalgroup,
         string_agg(finalgrouptype, ';' ORDER BY item_no) AS itemfinalgrouptype,
         string_agg(finalgroupcategory, ';' ORDER BY item_no) AS itemfinalgroupcategory
  FROM ${stand_in_submission_codes}
  WHERE item_no <= 450
  GROUP BY submission_id
), sent AS (
  SELECT *, [nullif(regexp_replace(
               t, '[^\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g'), '')
             FOR t IN [medicalrecordnumber, patientid]] AS echoed
  FROM submitted_claims
)
SELECT echoed[1] AS medicalrecordnumber, echoed[2] AS patientid, admitdate,
       '18010' AS grouperversionused,
       if(birthdate IS NULL OR coalesce(principaldiagnosis, '') = '', 5, 0) AS claimprocessedflag,
       itemfinalgroup, itemfinalgrouptype, itemfinalgroupcategory
FROM sent
LEFT JOIN lists USING (submission_id)
