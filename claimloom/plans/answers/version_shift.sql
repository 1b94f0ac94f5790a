SELECT *, line_count / sum(line_count) OVER (PARTITION BY old_group) AS share_of_old
FROM (
  SELECT coalesce(nullif(earlier.finalgroup, ''), '0') AS old_group, later.finalgroup AS new_group,
         count(*) AS line_count,
         coalesce(sum(earlier.payment), 0)::DECIMAL(22, 2) AS old_payment,
         coalesce(sum(later.payment), 0)::DECIMAL(22, 2) AS new_payment
  FROM ${newest_listings} AS earlier
  JOIN ${newest_record_listings} AS later USING (key)
  GROUP BY 1, 2
)
