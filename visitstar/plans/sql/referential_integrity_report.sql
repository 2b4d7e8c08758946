SELECT 'visa' AS relation, count(*) AS fact_rows,
       count(*) FILTER (WHERE visa_type_id IS NULL OR visa_type_id NOT IN (SELECT visa_type_id FROM visa)) AS orphan_rows,
       CAST(coalesce(sum("count") FILTER (WHERE visa_type_id IS NULL OR visa_type_id NOT IN (SELECT visa_type_id FROM visa)), 0) AS BIGINT) AS orphan_visitors FROM fact
UNION ALL
SELECT 'calendar', count(*),
       count(*) FILTER (WHERE arr_dt_cd IS NULL OR arr_dt_cd NOT IN (SELECT arr_dt_cd FROM calendar)),
       CAST(coalesce(sum("count") FILTER (WHERE arr_dt_cd IS NULL OR arr_dt_cd NOT IN (SELECT arr_dt_cd FROM calendar)), 0) AS BIGINT) FROM fact
UNION ALL
SELECT 'country', count(*),
       count(*) FILTER (WHERE country_cd IS NULL OR country_cd NOT IN (SELECT country_cd FROM countries WHERE country_cd IS NOT NULL)),
       CAST(coalesce(sum("count") FILTER (WHERE country_cd IS NULL OR country_cd NOT IN (SELECT country_cd FROM countries WHERE country_cd IS NOT NULL)), 0) AS BIGINT) FROM fact
UNION ALL
SELECT 'mode', count(*),
       count(*) FILTER (WHERE mode_id IS NULL OR mode_id NOT IN (SELECT mode_id FROM modes WHERE mode_id IS NOT NULL)),
       CAST(coalesce(sum("count") FILTER (WHERE mode_id IS NULL OR mode_id NOT IN (SELECT mode_id FROM modes WHERE mode_id IS NOT NULL)), 0) AS BIGINT) FROM fact
UNION ALL
SELECT 'port', count(*),
       count(*) FILTER (WHERE port_cd IS NULL OR port_cd NOT IN (SELECT iata_cd FROM ports)),
       CAST(coalesce(sum("count") FILTER (WHERE port_cd IS NULL OR port_cd NOT IN (SELECT iata_cd FROM ports)), 0) AS BIGINT) FROM fact
UNION ALL
SELECT 'state', count(*),
       count(*) FILTER (WHERE state_cd IS NULL OR state_cd NOT IN (SELECT state_cd FROM demographics)),
       CAST(coalesce(sum("count") FILTER (WHERE state_cd IS NULL OR state_cd NOT IN (SELECT state_cd FROM demographics)), 0) AS BIGINT) FROM fact
