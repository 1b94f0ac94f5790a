WITH lines AS (
  SELECT member_id, claimid, key, packagingflag, discountingflag,
         if(key IS NULL, 0, coalesce(allowed, 0)) AS amount,
         coalesce(if(allowed < 0, -payment, payment), 0) AS scheduled
  FROM claim_lines
  LEFT JOIN (SELECT * FROM ${newest_listings} WHERE claimprocessedflag = 0 AND payment IS NOT NULL)
    ON key = sequencenumber::VARCHAR
)
SELECT member_id, claimid, count(*) AS line_count, count(key) AS priced_lines,
       sum(amount)::DECIMAL(22, 2) AS allowed, sum(scheduled)::DECIMAL(22, 2) AS repriced,
       sum(scheduled - amount)::DECIMAL(22, 2) AS difference,
       sum(if(packagingflag = '1', amount, 0))::DECIMAL(22, 2) AS packaged_allowed,
       sum(if(discountingflag = '1', amount, 0))::DECIMAL(22, 2) AS discounted_allowed
FROM lines
GROUP BY member_id, claimid
