-- The change that counts for each line.
SELECT *
FROM line_changes
QUALIFY row_number() OVER (PARTITION BY sequencenumber ORDER BY changed_at DESC, change_id DESC) = 1
