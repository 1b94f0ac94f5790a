SELECT sequencenumber::VARCHAR AS sequencenumber, member_id, fromdate::VARCHAR AS fromdate,
       units::VARCHAR AS units, paid::VARCHAR::FLOAT AS paid,
       try_cast(regexp_extract(dischargestatus, whole, 1) AS INT) AS dischargestatus,
       try_cast(regexp_extract(providerzip, whole, 1) AS INT) AS providerzip,
       try_cast(regexp_extract(revcode, whole, 1) AS INT) AS revcode,
       try_cast(regexp_extract(icdversion, whole, 1) AS INT) AS icdversion,
       try_cast(regexp_extract(pos, whole, 1) AS INT) AS pos
FROM (SELECT *, '^\s*([+-]?[0-9]+)\s*$' AS whole FROM claim_lines)
