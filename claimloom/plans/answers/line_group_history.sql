WITH numbered AS (
  SELECT key, coalesce(finalgroup, '0') AS code, grouped_at,
         row_number() OVER (PARTITION BY key ORDER BY grouped_at, result_id, item_no) AS place
  FROM ${answer_listings}
  WHERE key <> ''
), in_series AS (
  SELECT *, place - row_number() OVER (PARTITION BY key, code ORDER BY place) AS series
  FROM numbered
), versions AS (
  SELECT key, code, min(place) AS place, min(grouped_at) AS valid_from, count(*) AS listings
  FROM in_series
  GROUP BY key, code, series
)
SELECT key AS sequencenumber, (row_number() OVER in_time)::INT AS version_no, code AS finalgroup,
       valid_from, lead(valid_from) OVER in_time AS valid_to, listings
FROM versions
WINDOW in_time AS (PARTITION BY key ORDER BY place)
