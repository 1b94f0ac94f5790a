WITH lines AS (
  SELECT *, row_number() OVER (PARTITION BY member_id, claimid ORDER BY sequencenumber) AS place
  FROM claim_lines
  LEFT JOIN (SELECT DISTINCT * FROM members) USING (member_id)
), checked AS (
  SELECT sequencenumber, unnest([
           if(member_id IS NULL OR claimid IS NULL, 'no_claim_key', NULL),
           if(member_id IS NOT NULL AND gender IS NULL, 'unknown_member', NULL),
           if(gender IS NOT NULL AND dob IS NULL, 'no_birthdate', NULL),
           if(claim_fromdate < dob, 'before_birth', NULL),
           if(claim_fromdate IS NULL OR claim_todate IS NULL, 'no_claim_dates', NULL),
           if(fromdate < claim_fromdate OR fromdate > claim_todate, 'outside_claim_dates', NULL),
           if(coalesce(icddiag1, '') = '', 'no_diagnosis', NULL),
           if(concat(hcpcs, modifier, modifier2, revcode, pos, icddiag1, icddiag2, icddiag3,
                     icddiag4, icddiag5) LIKE '%;%', 'delimiter', NULL),
           if(place > 450, 'over_cap', NULL)]) AS problem,
         member_id, claimid
  FROM lines
)
SELECT * FROM checked WHERE problem IS NOT NULL
