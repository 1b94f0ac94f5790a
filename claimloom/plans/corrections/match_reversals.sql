WITH signed AS (
  SELECT sequencenumber, paid, timezone('UTC', received_at)::DATE AS received_on,
         dense_rank() OVER (ORDER BY member_id, claimid, fromdate, hcpcs, abs(paid)) AS service,
         row_number() OVER (
           PARTITION BY member_id, claimid, fromdate, hcpcs, paid ORDER BY sequencenumber) AS nth
  FROM claim_lines
)
SELECT reversal.sequencenumber, reversal.paid, charge.sequencenumber AS cancelled_line,
       (reversal.received_on - charge.received_on)::INT AS days_between
FROM (SELECT * FROM signed WHERE paid < 0) AS reversal
LEFT JOIN (SELECT * FROM signed WHERE paid > 0) AS charge USING (service, nth)
