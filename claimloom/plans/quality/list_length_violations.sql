WITH counted AS (
  SELECT DISTINCT result_id,
         [coalesce(len(string_split(t, ';')), 0)::INT
          FOR t IN [medicalrecordnumber, itemfinalgroup, itemfinalgrouptype, itemfinalgroupcategory]]
           AS n
  FROM grouped_claims
)
SELECT result_id, n[1] AS key_items, n[2] AS group_items, n[3] AS type_items, n[4] AS category_items,
       if(list_min(n) >= 450, 'capped', 'mismatch') AS verdict, n[1] - list_min(n) AS uncovered_keys
FROM counted
WHERE list_min(n) <> list_max(n)
