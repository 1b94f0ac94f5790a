SELECT * FROM claim_lines WHERE sequencenumber NOT IN (SELECT sequencenumber FROM line_changes)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at)
FROM ${winning_changes}
WHERE change_type <> 'D'
