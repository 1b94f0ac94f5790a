SELECT sequencenumber, coalesce(finalgroup, '0') AS finalgroup,
       coalesce(finalgrouptype, '0') AS finalgrouptype,
       coalesce(finalgroupcategory, '0') AS finalgroupcategory,
       result_id, grouped_at, coalesce(listings, 0) AS listings
FROM claim_lines
LEFT JOIN ${newest_listings} ON key = sequencenumber::VARCHAR
