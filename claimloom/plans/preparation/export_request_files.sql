WITH texts AS (
  SELECT * EXCLUDE (submitted_at) REPLACE (
    try_cast(totalcharges::DOUBLE::VARCHAR AS DECIMAL(38, 2)) AS totalcharges,
    try_cast(drugcharges::DOUBLE::VARCHAR AS DECIMAL(38, 2)) AS drugcharges,
    try_cast(observationcharges::DOUBLE::VARCHAR AS DECIMAL(38, 2)) AS observationcharges,
    try_cast(supplycharges::DOUBLE::VARCHAR AS DECIMAL(38, 2)) AS supplycharges)
  FROM submitted_claims
), fields AS (
  SELECT submission_id,
         list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (submission_id))::VARCHAR, ''))) AS raw
  FROM texts
)
SELECT submission_id,
       regexp_replace(
         array_to_string([if(regexp_matches(f, '[",\r\n]'), '"' || replace(f, '"', '""') || '"', f)
                          FOR f IN raw], ','),
         '[^\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') AS record_text
FROM fields
