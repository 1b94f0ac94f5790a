WITH records AS (
  SELECT [coalesce(string_split(t, ';'), [])
          FOR t IN [medicalrecordnumber, itemfinalgroup, itemfinalgrouptype, itemfinalgroupcategory]]
           AS lists,
         [len(l) FOR l IN lists] AS lengths
  FROM ${decode_grouper_records}
), listed AS (
  SELECT unnest(lists[1]) AS key, unnest(lists[2]) AS finalgroup,
         unnest(lists[3]) AS finalgrouptype, unnest(lists[4]) AS finalgroupcategory
  FROM records
  WHERE list_min(lengths) = list_max(lengths) OR list_min(lengths) >= 450
), coded AS (
  SELECT sequencenumber, coalesce(finalgroup, '0') AS finalgroup,
         coalesce(finalgrouptype, '0') AS finalgrouptype,
         coalesce(finalgroupcategory, '0') AS finalgroupcategory
  FROM claim_lines
  LEFT JOIN listed ON key = sequencenumber::VARCHAR
)
SELECT * FROM ${described_lines}
