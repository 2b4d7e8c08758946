SELECT TRY_CAST(trim(code, ' ') AS INTEGER) AS code, Name AS name,
       CASE WHEN starts_with(upper(trim(Name, ' ')), 'INVALID') THEN 'invalid'
            WHEN starts_with(upper(trim(Name, ' ')), 'COLLAPSED') THEN 'collapsed'
            WHEN starts_with(upper(trim(Name, ' ')), 'NO ') AND contains(upper(trim(Name, ' ')), 'CODE') THEN 'unassigned'
            WHEN starts_with(upper(trim(Name, ' ')), 'UNKNOWN') THEN 'unknown'
            ELSE 'valid' END AS status
FROM country_codes
