SELECT cleaner, rows_before, rows_after, rows_before - rows_after AS rows_dropped FROM (
    SELECT 'demographics' AS cleaner, (SELECT count(*) FROM city_demographics) AS rows_before, (SELECT count(*) FROM demo_rows) AS rows_after
    UNION ALL SELECT 'temperatures', (SELECT count(*) FROM city_temperatures), (SELECT count(*) FROM readings)
    UNION ALL SELECT 'airports', (SELECT count(*) FROM airport_codes), (SELECT count(*) FROM ports)
    UNION ALL SELECT 'arrival_dates', (SELECT count(*) FROM arrivals), (SELECT count(*) FROM calendar)
    UNION ALL SELECT 'visa_types', (SELECT count(*) FROM arrivals), (SELECT count(*) FROM visa)
    UNION ALL SELECT 'facts', (SELECT count(*) FROM arrivals), (SELECT count(*) FROM kept))
