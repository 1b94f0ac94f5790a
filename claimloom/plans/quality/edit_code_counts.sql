WITH answers AS (
  SELECT *, count(*) OVER (PARTITION BY nationalprovideridentifier) AS provider_answers
  FROM (SELECT DISTINCT * FROM grouped_claims)
), codes AS (
  SELECT nationalprovideridentifier AS providerid, claimprocessedflag, provider_answers,
         unnest(list_distinct([substring(claimedits, n, 4)
                               FOR n IN range(1, length(claimedits) + 1, 4)])) AS edit_code
  FROM answers
)
SELECT providerid, edit_code, count(*) AS answer_count,
       count(*) FILTER (claimprocessedflag <> 0) AS refused_count,
       count(*) / provider_answers AS answer_share
FROM codes
GROUP BY providerid, edit_code, provider_answers
