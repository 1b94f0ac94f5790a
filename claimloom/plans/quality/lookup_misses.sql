WITH listed AS (
  SELECT result_id, grouped_at, unnest(string_split(itemfinalgroup, ';')) AS g,
         unnest(string_split(itemfinalgrouptype, ';')) AS t,
         unnest(string_split(itemfinalgroupcategory, ';')) AS c
  FROM (SELECT DISTINCT * FROM grouped_claims)
), triples AS (
  SELECT g, coalesce(t, '0') AS t, coalesce(c, '0') AS c, count(*) AS item_count,
         count(DISTINCT result_id) AS answer_count, min(grouped_at) AS first_seen
  FROM listed
  WHERE g IS NOT NULL
  GROUP BY 1, 2, 3
), checked AS (
  SELECT g AS finalgroup, t AS finalgrouptype, c AS finalgroupcategory,
         [g, t, c] IN (SELECT [finalgroup, finalgrouptype, finalgroupcategory] FROM group_codes)
           AS triple_known,
         g IN (SELECT finalgroup FROM group_codes) AS group_known,
         t IN (SELECT finalgrouptype FROM group_types) AS type_known,
         c IN (SELECT finalgroupcategory FROM group_categories) AS category_known,
         item_count, answer_count, first_seen
  FROM triples
)
SELECT * FROM checked WHERE NOT (triple_known AND group_known AND type_known AND category_known)
