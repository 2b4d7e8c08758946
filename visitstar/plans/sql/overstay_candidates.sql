SELECT cic_id, visa_type, admitted_until, departure_date,
       CAST(departure_date - admitted_until AS INTEGER) AS days_over
FROM (SELECT CAST(floor(cicid) AS BIGINT) AS cic_id, visatype AS visa_type,
             CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until,
             DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS departure_date
      FROM kept)
WHERE departure_date > admitted_until
