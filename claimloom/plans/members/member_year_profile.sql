WITH lines AS (
  SELECT member_id, fromdate, providerid, coalesce(paid, 0) AS paid, finalgrouptype AS kind
  FROM ${grouped_lines}
  LEFT JOIN group_codes USING (finalgroup)
  WHERE member_id <> 'UNMATCHED' AND fromdate IS NOT NULL
)
SELECT member_id, year(fromdate)::INT AS service_year, count(DISTINCT fromdate) AS service_days,
       count(DISTINCT providerid) AS provider_count,
       sum(if(kind = '1', paid, 0))::DECIMAL(22, 2) AS paid_type_1,
       sum(if(kind = '2', paid, 0))::DECIMAL(22, 2) AS paid_type_2,
       sum(if(kind = '3', paid, 0))::DECIMAL(22, 2) AS paid_type_3,
       sum(if(kind = '4', paid, 0))::DECIMAL(22, 2) AS paid_type_4,
       sum(if(kind = '5', paid, 0))::DECIMAL(22, 2) AS paid_type_5,
       sum(if(kind = '6', paid, 0))::DECIMAL(22, 2) AS paid_type_6,
       sum(if(kind = '7', paid, 0))::DECIMAL(22, 2) AS paid_type_7,
       sum(if(kind IN ('1', '2', '3', '4', '5', '6', '7'), 0, paid))::DECIMAL(22, 2) AS paid_other,
       sum(paid)::DECIMAL(22, 2) AS paid_total
FROM lines
GROUP BY 1, 2
