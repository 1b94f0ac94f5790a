SELECT icddiag1, hcpcs, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM claim_lines
WHERE icddiag1 IS NOT NULL AND hcpcs IS NOT NULL
GROUP BY icddiag1, hcpcs
QUALIFY 1000 * line_estimate >= total_lines
