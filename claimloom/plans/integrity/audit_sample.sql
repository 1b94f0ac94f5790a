WITH claims AS (
  SELECT member_id, claimid, first(providerid ORDER BY sequencenumber) AS providerid,
         if(sum(paid) >= 1000, 'high', 'low') AS tier,
         coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid,
         sha256('audit:' || min(sequencenumber)) AS lot
  FROM claim_lines
  GROUP BY member_id, claimid
)
SELECT * EXCLUDE (lot), count(*) OVER (PARTITION BY providerid, tier) AS stratum_claims,
       stratum_claims / least(stratum_claims, 5) AS sample_weight
FROM claims
QUALIFY row_number() OVER (PARTITION BY providerid, tier ORDER BY lot) <= 5
