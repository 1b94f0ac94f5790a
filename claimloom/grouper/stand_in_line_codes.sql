-- The codes that the stand-in grouper gives the rows of a table named lines.
SELECT sequencenumber, member_id, claimid,
       if(unanswered, '0', coalesce(finalgroup, '999')) AS finalgroup,
       if(unanswered, '0', coalesce(finalgrouptype, '8')) AS finalgrouptype,
       if(unanswered, '0', coalesce(finalgroupcategory, '99')) AS finalgroupcategory
FROM (
  SELECT sequencenumber, member_id, claimid, coalesce(hcpcs, 'XX') AS hcpcs,
         row_number() OVER in_claim > 450
           OR coalesce(first_value(icddiag1) OVER in_claim, '') = ''
           OR dob IS NULL
           OR bool_or(coalesce(hcpcs, '') LIKE '%;%') OVER (PARTITION BY member_id, claimid)
           AS unanswered
  FROM lines
  LEFT JOIN (SELECT DISTINCT * FROM members) USING (member_id)
  WINDOW in_claim AS (PARTITION BY member_id, claimid ORDER BY sequencenumber)
)
LEFT JOIN procedure_groups USING (hcpcs)
