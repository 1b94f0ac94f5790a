SELECT coalesce(medicalrecordnumber, '') AS medicalrecordnumber, claimprocessedflag,
       coalesce(claimedits, '') AS claimedits, coalesce(itemfinalgroup, '') AS itemfinalgroup,
       try_cast(totalpayment::DOUBLE::VARCHAR AS DECIMAL(22, 2)) AS totalpayment,
       count(result_id) AS old_count, count(record_id) AS new_count
FROM (
  SELECT * FROM grouped_claims
  UNION ALL BY NAME
  SELECT * FROM ${decode_grouper_records} WHERE status = 'ok'
)
GROUP BY 1, 2, 3, 4, 5
HAVING old_count <> new_count
