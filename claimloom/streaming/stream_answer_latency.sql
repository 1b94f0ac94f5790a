SELECT sequencenumber, providerid, received_at, result_id,
       (epoch_us(grouped_at) - epoch_us(received_at)) // 1000000 AS wait_seconds,
       result_id IS NULL AS overdue
FROM claim_lines
LEFT JOIN ${answer_listings}
  ON key = sequencenumber::VARCHAR
  AND grouped_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY sequencenumber ORDER BY grouped_at, result_id) = 1
