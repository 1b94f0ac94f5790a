SELECT submission_id, item_no, sequencenumber, finalgroup, finalgrouptype, finalgroupcategory,
       coalesce(group_description, 'Claim could not be processed') AS group_description
FROM ${stand_in_submission_codes}
LEFT JOIN group_codes USING (finalgroup, finalgrouptype, finalgroupcategory)
