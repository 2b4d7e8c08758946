SELECT 'fact_usa_immigration' AS table_name, 'arr_year,arr_month' AS partition_columns, count(*) AS row_count FROM fact
UNION ALL
SELECT 'lu_usa_demographics' AS table_name, '' AS partition_columns, count(*) AS row_count FROM demographics
UNION ALL
SELECT 'lu_arrival_calendar' AS table_name, 'arr_year,arr_month' AS partition_columns, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'lu_country' AS table_name, '' AS partition_columns, count(*) AS row_count FROM countries
UNION ALL
SELECT 'lu_visa' AS table_name, '' AS partition_columns, count(*) AS row_count FROM visa
UNION ALL
SELECT 'lu_port' AS table_name, '' AS partition_columns, count(*) AS row_count FROM ports
UNION ALL
SELECT 'lu_travel_mode' AS table_name, '' AS partition_columns, count(*) AS row_count FROM modes
