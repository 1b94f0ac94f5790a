SELECT finalgroup, coalesce(group_description, 'Claim could not be processed') AS group_description,
       count(*) AS line_count, coalesce(sum(payment), 0)::DECIMAL(22, 2) AS payment
FROM (SELECT coalesce(finalgroup, '0') AS finalgroup, payment FROM ${newest_listings})
LEFT JOIN group_codes USING (finalgroup)
GROUP BY 1, 2
