SELECT 'fact_usa_immigration' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM fact
UNION ALL
SELECT 'lu_usa_demographics' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM demographics
UNION ALL
SELECT 'lu_arrival_calendar' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM calendar
UNION ALL
SELECT 'lu_country' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM countries
UNION ALL
SELECT 'lu_visa' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM visa
UNION ALL
SELECT 'lu_port' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM ports
UNION ALL
SELECT 'lu_travel_mode' AS table_name, count(*) AS stored_rows, count(*) AS added_rows FROM modes
