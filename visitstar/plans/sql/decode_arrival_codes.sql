SELECT CAST(floor(k.cicid) AS BIGINT) AS cic_id, c.Name AS country_nm, p.place AS port_place,
       m.mode_type,
       CASE WHEN s.code IS NOT NULL THEN s.label WHEN k.i94addr IS NOT NULL THEN 'All Other Codes' END AS state_name,
       CASE k.i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_category
FROM kept k
LEFT JOIN country_codes c ON TRY_CAST(trim(c.code, ' ') AS INTEGER) = TRY_CAST(floor(k.i94res) AS INTEGER)
LEFT JOIN port_labels p ON p.code = k.i94port
LEFT JOIN modes m ON m.mode_id = TRY_CAST(floor(k.i94mode) AS INTEGER)
LEFT JOIN states s ON s.code = k.i94addr
