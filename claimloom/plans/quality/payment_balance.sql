WITH amounts AS (
  SELECT DISTINCT result_id, totalpayment,
         [[try_cast(regexp_extract(item, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2))
           FOR item IN coalesce(string_split(t, ';'), [])]
          FOR t IN [itemtotalpayment, visittotalpayment]] AS lists
  FROM grouped_claims
  WHERE claimprocessedflag = 0
), balances AS (
  SELECT result_id, coalesce(list_sum(lists[1]), 0)::DECIMAL(22, 2) AS item_sum,
         coalesce(list_sum(lists[2]), 0)::DECIMAL(22, 2) AS visit_sum, totalpayment,
         (len(flatten(lists)) - list_count(flatten(lists)))::INT AS unreadable_items,
         item_sum = visit_sum AS visits_agree,
         coalesce(isfinite(totalpayment) AND abs(totalpayment::DOUBLE - item_sum::DOUBLE)
                    <= 0.005 + abs(item_sum::DOUBLE) / 1000000, false) AS total_agrees
  FROM amounts
)
SELECT * FROM balances WHERE NOT visits_agree OR NOT total_agrees OR unreadable_items > 0
