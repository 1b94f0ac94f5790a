SELECT sequencenumber, change_id, changed_at, change_type = 'D' AS deleted,
       if(deleted, NULL, member_id) AS member_id, if(deleted, NULL, claimid) AS claimid,
       if(deleted, NULL, hcpcs) AS hcpcs, if(deleted, NULL, paid) AS paid, change_count
FROM ${winning_changes}
JOIN (
  SELECT sequencenumber, count(DISTINCT change_id) AS change_count FROM line_changes GROUP BY 1
) USING (sequencenumber)
