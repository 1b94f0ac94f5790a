WITH answers AS (
  SELECT result_id,
         [coalesce(len(string_split(t, ';')), 0)
          FOR t IN [medicalrecordnumber, itemfinalgroup, itemfinalgrouptype, itemfinalgroupcategory,
                    itemvisitid, itempackagingflag, itemmultiprocdiscountingflag]] AS lengths
  FROM grouped_claims
)
SELECT result_id, item_no, key AS sequencenumber, finalgroup, finalgrouptype, finalgroupcategory,
       visitid, packagingflag, discountingflag
FROM ${answer_listings}
WHERE result_id IN (
  SELECT result_id FROM answers
  WHERE list_min(lengths) = list_max(lengths) OR list_min(lengths) >= 450)
