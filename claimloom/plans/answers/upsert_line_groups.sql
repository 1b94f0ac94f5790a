WITH merged AS (
  SELECT key, previous_group, finalgroup AS new_group,
         CASE WHEN previous_group IS NULL THEN 'inserted'
              WHEN finalgroup IS NULL OR finalgroup IN (previous_group, '0') THEN 'kept'
              ELSE 'updated' END AS merge_action
  FROM (
    SELECT key, coalesce(nullif(finalgroup, ''), '0') AS previous_group FROM ${newest_listings})
  FULL JOIN ${newest_record_listings} USING (key)
)
SELECT key AS sequencenumber, if(merge_action = 'kept', previous_group, new_group) AS finalgroup,
       previous_group, merge_action
FROM merged
