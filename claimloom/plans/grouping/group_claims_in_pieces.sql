WITH lines AS (
  SELECT * REPLACE (
    concat_ws('/', piece_no, claimid) AS claimid,
    first_value(icddiag1) OVER (PARTITION BY member_id, claimid ORDER BY sequencenumber) AS icddiag1
  )
  FROM ${lines_in_pieces}
), coded AS (SELECT * EXCLUDE (member_id, claimid) FROM ${stand_in_line_codes})
SELECT * FROM ${described_lines}
