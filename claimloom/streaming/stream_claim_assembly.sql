SELECT member_id, claimid, count(*) AS line_count,
       string_agg(sequencenumber::VARCHAR, ';' ORDER BY sequencenumber) AS medicalrecordnumber,
       string_agg(coalesce(hcpcs, 'XX'), ';' ORDER BY sequencenumber) AS procedurehcpcs,
       first(icddiag1 ORDER BY sequencenumber) AS principaldiagnosis,
       min(claim_fromdate) AS admitdate, max(claim_todate) AS dischargedate,
       sum(mr_paid)::DECIMAL(22, 2) AS totalcharges, max(received_at) AS last_received
FROM claim_lines
GROUP BY member_id, claimid
