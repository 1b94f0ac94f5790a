WITH early AS (
  SELECT * FROM line_changes
  WHERE received_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
  QUALIFY row_number() OVER (
    PARTITION BY sequencenumber ORDER BY changed_at DESC, change_id DESC) = 1
), states AS (
  SELECT sequencenumber, fromdate, paid, false AS is_after
  FROM claim_lines
  WHERE sequencenumber NOT IN (SELECT sequencenumber FROM early)
  UNION ALL
  SELECT sequencenumber, fromdate, paid, false FROM early WHERE change_type <> 'D'
  UNION ALL
  SELECT sequencenumber, fromdate, paid, true FROM ${apply_line_changes}
)
SELECT date_trunc('month', fromdate)::DATE AS service_month,
       count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
       coalesce(sum(paid) FILTER (NOT is_after), 0)::DECIMAL(22, 2) AS paid_before,
       coalesce(sum(paid) FILTER (is_after), 0)::DECIMAL(22, 2) AS paid_after,
       bool_or(sequencenumber IN (
         SELECT sequencenumber FROM ${winning_changes}
         WHERE received_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00')) AS rewritten
FROM states
GROUP BY 1
