-- The rows of a table named coded, with descriptions.
SELECT coded.*,
       coalesce(group_description, 'Claim could not be processed') AS group_description,
       coalesce(service_line, '0') AS service_line,
       coalesce(type_description, 'Claim could not be processed') AS type_description,
       coalesce(category_description, 'Claim could not be processed') AS category_description
FROM coded
LEFT JOIN group_codes USING (finalgroup, finalgrouptype, finalgroupcategory)
LEFT JOIN group_types USING (finalgrouptype)
LEFT JOIN group_categories USING (finalgroupcategory)
