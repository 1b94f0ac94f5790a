WITH lists AS (
  SELECT submission_id, string_agg(finalgroup, ';' ORDER BY item_no) AS itemfinalgroup
  FROM ${stand_in_submission_codes}
  WHERE item_no <= 450
  GROUP BY submission_id
), claims AS (
  SELECT submission_id,
         len(string_split(medicalrecordnumber, ';')) > 999
           OR regexp_matches(itemcharges, '[^;]{11}') AS crashes
  FROM submitted_claims
)
SELECT submission_id, if(crashes, 'failed', 'answered') AS status,
       if(crashes, NULL, itemfinalgroup) AS itemfinalgroup
FROM claims
LEFT JOIN lists USING (submission_id)
