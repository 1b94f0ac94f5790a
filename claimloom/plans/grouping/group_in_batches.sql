SELECT submission_id, item_no, sequencenumber, finalgroup, finalgrouptype, finalgroupcategory,
       1 AS run_no
FROM ${stand_in_submission_codes}
