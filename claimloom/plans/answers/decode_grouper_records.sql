WITH texts AS (
  SELECT record_id, regexp_replace(record_text, '\r$', '') || ',' AS text FROM grouper_records
), split AS (
  SELECT record_id, regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*),){20}') AS well_formed,
         [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
          FOR raw IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS f
  FROM texts
), typed AS (
  SELECT record_id, f, f[1] AS medicalrecordnumber, f[2] AS nationalprovideridentifier,
         try_cast(regexp_extract(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS admitdate,
         f[4] AS patientid, f[5] AS grouperversionused,
         try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS INT) AS claimprocessedflag,
         f[7] AS claimedits, try_cast(regexp_extract(f[8], '^-?[0-9]+$') AS INT) AS numvisits,
         f[9] AS itemvisitid, f[10] AS itemfinalgroup, f[11] AS itemfinalgrouptype,
         f[12] AS itemfinalgroupcategory, f[13] AS itemmultiprocdiscountingflag,
         f[14] AS itempackagingflag, f[15] AS itemadjustedgroupweight, f[16] AS itemtotalpayment,
         f[17] AS visitadjustedgroupweight, f[18] AS visittotalpayment,
         try_cast(regexp_extract(f[19], '^-?[0-9]+(\.[0-9]+)?$') AS FLOAT) AS adjustedgroupweight,
         try_cast(regexp_extract(f[20], '^-?[0-9]+(\.[0-9]+)?$') AS FLOAT) AS totalpayment
  FROM split
  WHERE well_formed
), sound AS (
  SELECT * EXCLUDE (f)
  FROM typed
  WHERE (f[3] IS NULL OR admitdate >= DATE '0001-01-01')
    AND (f[6] IS NULL OR claimprocessedflag IS NOT NULL)
    AND (f[8] IS NULL OR numvisits IS NOT NULL)
    AND (f[19] IS NULL OR isfinite(adjustedgroupweight))
    AND (f[20] IS NULL OR isfinite(totalpayment))
)
SELECT split.record_id,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN sound.record_id IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status,
       sound.* EXCLUDE (record_id)
FROM split
LEFT JOIN sound ON sound.record_id = split.record_id
