SELECT sequencenumber, first_value(sequencenumber) OVER alike AS original_line,
       (row_number() OVER alike - 1)::INT AS copy_no,
       claimid IS NOT DISTINCT FROM first_value(claimid) OVER alike AS same_claim, paid
FROM claim_lines
WHERE member_id <> 'UNMATCHED' AND paid > 0
  AND providerid IS NOT NULL AND fromdate IS NOT NULL AND hcpcs IS NOT NULL
WINDOW alike AS (
  PARTITION BY member_id, providerid, fromdate, hcpcs, modifier, modifier2, units, paid
  ORDER BY received_at, sequencenumber)
QUALIFY copy_no > 0
