-- Every appearance of a key in an answer, with the items at its position. Repeated rows count once.
SELECT result_id, grouped_at, claimprocessedflag, nationalprovideridentifier, admitdate, key, item_no,
       string_split(itemfinalgroup, ';')[item_no] AS finalgroup,
       string_split(itemfinalgrouptype, ';')[item_no] AS finalgrouptype,
       string_split(itemfinalgroupcategory, ';')[item_no] AS finalgroupcategory,
       string_split(itemvisitid, ';')[item_no] AS visitid,
       string_split(itempackagingflag, ';')[item_no] AS packagingflag,
       string_split(itemmultiprocdiscountingflag, ';')[item_no] AS discountingflag,
       try_cast(regexp_extract(string_split(itemadjustedgroupweight, ';')[item_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 4)) AS weight,
       try_cast(regexp_extract(string_split(itemtotalpayment, ';')[item_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS payment
FROM (
  SELECT *, unnest(keys) AS key, generate_subscripts(keys, 1)::INT AS item_no
  FROM (SELECT DISTINCT *, string_split(medicalrecordnumber, ';') AS keys FROM grouped_claims)
)
