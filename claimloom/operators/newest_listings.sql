-- The listing that counts for each non-empty key, and how many the key has.
SELECT *, count(*) OVER (PARTITION BY key) AS listings
FROM ${answer_listings}
WHERE key <> ''
QUALIFY row_number() OVER (
  PARTITION BY key ORDER BY grouped_at DESC, result_id DESC, item_no DESC) = 1
