-- Every claim line with its newest group.
SELECT line.*, coalesce(listing.finalgroup, '0') AS finalgroup
FROM claim_lines AS line
LEFT JOIN ${newest_listings} AS listing ON listing.key = line.sequencenumber::VARCHAR
