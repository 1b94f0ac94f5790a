WITH providers AS (
  SELECT nationalprovideridentifier AS providerid, year(admitdate)::INT AS service_year,
         count(DISTINCT (result_id, visitid)) AS visit_count,
         sum(weight)::DECIMAL(22, 4) AS total_weight
  FROM ${newest_listings}
  WHERE claimprocessedflag = 0 AND visitid <> '' AND weight IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, total_weight::DOUBLE / visit_count AS case_mix,
       case_mix / nullif((sum(total_weight) OVER peers)::DOUBLE / sum(visit_count) OVER peers, 0)
         AS case_mix_index
FROM providers
WINDOW peers AS (PARTITION BY service_year)
