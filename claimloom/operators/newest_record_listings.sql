-- The newest group and payment of each non-empty key in the valid raw records.
SELECT key, coalesce(nullif(string_split(itemfinalgroup, ';')[item_no], ''), '0') AS finalgroup,
       try_cast(regexp_extract(string_split(itemtotalpayment, ';')[item_no],
                               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS payment
FROM (
  SELECT *, unnest(string_split(medicalrecordnumber, ';')) AS key,
         generate_subscripts(string_split(medicalrecordnumber, ';'), 1) AS item_no
  FROM ${decode_grouper_records}
  JOIN grouper_records USING (record_id)
)
WHERE key <> ''
QUALIFY row_number() OVER (
  PARTITION BY key ORDER BY written_at DESC, record_id DESC, item_no DESC) = 1
