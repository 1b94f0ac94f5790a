WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS solid
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY solid ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY solid) AS group_size,
       doc_id = keep_id AS kept,
       sha256(solid) AS text_sha256
FROM squeezed
