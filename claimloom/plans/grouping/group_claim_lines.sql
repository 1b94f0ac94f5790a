WITH lines AS (SELECT * FROM claim_lines),
coded AS (SELECT * EXCLUDE (member_id, claimid) FROM ${stand_in_line_codes})
SELECT * FROM ${described_lines}
