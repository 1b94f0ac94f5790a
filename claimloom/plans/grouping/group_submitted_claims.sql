WITH coded AS (
  SELECT sequencenumber, finalgroup, finalgrouptype, finalgroupcategory
  FROM ${stand_in_submission_codes}
)
SELECT * FROM ${described_lines}
