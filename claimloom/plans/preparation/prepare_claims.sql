WITH claims AS (
  SELECT member_id, first(line ORDER BY sequencenumber) AS head,
         string_agg(sequencenumber::VARCHAR, ';' ORDER BY sequencenumber) AS medicalrecordnumber,
         string_agg(coalesce(hcpcs, 'XX'), ';' ORDER BY sequencenumber) AS procedurehcpcs,
         string_agg(concat(modifier), ';' ORDER BY sequencenumber) AS itemmodifier1,
         string_agg(concat(modifier2), ';' ORDER BY sequencenumber) AS itemmodifier2,
         string_agg(concat(revcode), ';' ORDER BY sequencenumber) AS itemrevenuecode,
         string_agg(concat(abs(units)), ';' ORDER BY sequencenumber) AS itemunitsofservice,
         string_agg(concat(abs(paid)), ';' ORDER BY sequencenumber) AS itemcharges,
         string_agg(concat(fromdate), ';' ORDER BY sequencenumber) AS itemservicedate,
         string_agg('0', ';') AS itemactionflag,
         string_agg(if(line_class LIKE 'P%', '1', '0'), ';' ORDER BY sequencenumber)
           AS itemprofessionalserviceflag,
         string_agg(concat(allowed - paid), ';' ORDER BY sequencenumber) AS itemnoncoveredcharges,
         string_agg(concat(patientpay), ';' ORDER BY sequencenumber) AS itemcostshare,
         string_agg(concat(pos), ';' ORDER BY sequencenumber) AS itemplaceofservice,
         min(claim_fromdate) AS admitdate, max(claim_todate) AS dischargedate,
         sum(mr_paid)::VARCHAR::FLOAT AS totalcharges, max(operating_id) AS operatingphysician
  FROM claim_lines AS line
  GROUP BY member_id, claimid
), recoded AS (
  SELECT *,
         [CASE WHEN f IN ('Y', 'N', 'U', 'W') THEN f WHEN f = '1' THEN 'Y' ELSE 'N' END
          FOR f IN [head.poa1, head.poa2, head.poa3, head.poa4, head.poa5]] AS flags,
         [try_cast(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1) AS INT)
          FOR t IN [head.dischargestatus, substring(head.icdversion, 2, 1), head.providerzip]]
           AS numbers
  FROM claims
)
SELECT NULL::VARCHAR AS patientname, NULL::VARCHAR AS accountnumber, medicalrecordnumber,
       head.providerid AS nationalprovideridentifier, admitdate, dischargedate, dob AS birthdate,
       floor((admitdate - dob) / 365.25)::INT AS ageinyears, gender AS sex,
       head.billtype AS typeofbill, NULL::VARCHAR AS conditioncode, numbers[1] AS dischargestatus,
       '1' AS userkey1, '2' AS userkey2, totalcharges, head.icddiag1 AS principaldiagnosis,
       concat_ws(';', head.icddiag2, head.icddiag3, head.icddiag4, head.icddiag5)
         AS secondarydiagnosis,
       NULL::VARCHAR AS reasonforvisitdiagnosis, procedurehcpcs, itemmodifier1, itemmodifier2,
       NULL::VARCHAR AS itemmodifier3, NULL::VARCHAR AS itemmodifier4,
       NULL::VARCHAR AS itemmodifier5, itemrevenuecode, itemunitsofservice, itemcharges,
       itemservicedate, itemactionflag, NULL::VARCHAR AS occurrencecode,
       NULL::VARCHAR AS occurrencecodedate, itemprofessionalserviceflag,
       numbers[2] AS icdversionqualifier, flags[1] AS principaldiagnosispoa,
       array_to_string(flags[2:], ';') AS secondarydiagnosispoa, NULL::VARCHAR AS valuecode,
       NULL::VARCHAR AS valuecodeamount, 9 AS admitpriority, itemnoncoveredcharges,
       NULL::VARCHAR AS filler_formerlypointoforigin, numbers[3] AS providerzipcode,
       NULL::VARCHAR AS itemndccode, NULL::INT AS userdefinednumberofvisits, operatingphysician,
       member_id AS patientid, NULL::VARCHAR AS externalcauseofinjurydiagnosis,
       NULL::VARCHAR AS externalcauseofinjurydiagnosispoa, NULL::FLOAT AS drugcharges,
       NULL::FLOAT AS observationcharges, NULL::INT AS observationunits,
       NULL::FLOAT AS supplycharges, NULL::VARCHAR AS claimtype, NULL::INT AS financialpayer,
       NULL::INT AS memberbenefitplan, itemcostshare, itemplaceofservice
FROM recoded
LEFT JOIN (SELECT DISTINCT * FROM members) USING (member_id)
