SELECT providerid,
       (row_number() OVER (PARTITION BY providerid ORDER BY paid DESC, finalgroup))::INT AS place,
       finalgroup, coalesce(group_description, 'Claim could not be processed') AS group_description,
       line_count, paid,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY providerid), 0) AS paid_share
FROM (
  SELECT providerid, finalgroup, count(*) AS line_count,
         coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid
  FROM ${grouped_lines}
  WHERE finalgroup <> '0' AND providerid IS NOT NULL
  GROUP BY providerid, finalgroup
)
LEFT JOIN group_codes USING (finalgroup)
QUALIFY place <= 5
