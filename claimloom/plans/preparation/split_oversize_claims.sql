SELECT member_id, claimid, piece_no, count(*)::INT AS line_count,
       string_agg(sequencenumber::VARCHAR, ';' ORDER BY fromdate NULLS LAST, sequencenumber)
         AS medicalrecordnumber,
       min(fromdate) AS first_day, max(fromdate) AS last_day
FROM ${lines_in_pieces}
GROUP BY member_id, claimid, piece_no
