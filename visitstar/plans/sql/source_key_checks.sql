SELECT 'arrivals' AS table_name, 'cicid' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "cicid" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("cicid" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("cicid" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "cicid" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("cicid" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "cicid", count(*) AS n FROM arrivals GROUP BY ALL)
UNION ALL
SELECT 'city_temperatures' AS table_name, 'dt,City,Country' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "dt" IS NULL OR "City" IS NULL OR "Country" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("dt" IS NULL OR "City" IS NULL OR "Country" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("dt" IS NULL OR "City" IS NULL OR "Country" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "dt" IS NULL OR "City" IS NULL OR "Country" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("dt" IS NULL OR "City" IS NULL OR "Country" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "dt", "City", "Country", count(*) AS n FROM city_temperatures GROUP BY ALL)
UNION ALL
SELECT 'city_demographics' AS table_name, 'city,state,state_code,race' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "city" IS NULL OR "state" IS NULL OR "state_code" IS NULL OR "race" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("city" IS NULL OR "state" IS NULL OR "state_code" IS NULL OR "race" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("city" IS NULL OR "state" IS NULL OR "state_code" IS NULL OR "race" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "city" IS NULL OR "state" IS NULL OR "state_code" IS NULL OR "race" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("city" IS NULL OR "state" IS NULL OR "state_code" IS NULL OR "race" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "city", "state", "state_code", "race", count(*) AS n FROM city_demographics GROUP BY ALL)
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "ident" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("ident" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("ident" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "ident" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("ident" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "ident", count(*) AS n FROM airport_codes GROUP BY ALL)
UNION ALL
SELECT 'country_codes' AS table_name, 'code' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "code" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("code" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("code" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "code" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("code" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "code", count(*) AS n FROM country_codes GROUP BY ALL)
UNION ALL
SELECT 'travel_modes' AS table_name, 'mode_id' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "mode_id" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("mode_id" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("mode_id" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "mode_id" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("mode_id" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "mode_id", count(*) AS n FROM travel_modes GROUP BY ALL)
UNION ALL
SELECT 'port_codes' AS table_name, 'code' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE "code" IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE NOT ("code" IS NULL) AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT ("code" IS NULL)), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n), 0) > 0 AND coalesce(sum(n) FILTER (WHERE "code" IS NULL), 0) = 0
         AND count(*) FILTER (WHERE NOT ("code" IS NULL) AND n > 1) = 0 AS passed
FROM (SELECT "code", count(*) AS n FROM port_codes GROUP BY ALL)
