SELECT *, (sum(line_count) OVER (ORDER BY first_line) - line_count)::BIGINT AS lines_before,
       (64 * lines_before // (SELECT count(*) FROM claim_lines))::INT AS batch_no
FROM (
  SELECT member_id, claimid, min(sequencenumber) AS first_line, count(*) AS line_count
  FROM claim_lines
  GROUP BY member_id, claimid
)
