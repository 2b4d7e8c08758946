SELECT 'city_temperatures' AS table_name, 'dt' AS column_name, 'date' AS target_type, count("dt") AS present,
       count(*) FILTER (WHERE "dt" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("dt", ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim("dt", ' '), '%Y-%m-%d') IS NOT NULL), false)) AS failed FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperature' AS column_name, 'decimal' AS target_type, count("AverageTemperature") AS present,
       count(*) FILTER (WHERE "AverageTemperature" IS NOT NULL AND NOT coalesce(TRY_CAST(trim("AverageTemperature", ' ') AS DECIMAL(38,18)) IS NOT NULL, false)) AS failed FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, 'decimal' AS target_type, count("AverageTemperatureUncertainty") AS present,
       count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NOT NULL AND NOT coalesce(TRY_CAST(trim("AverageTemperatureUncertainty", ' ') AS DECIMAL(38,18)) IS NOT NULL, false)) AS failed FROM city_temperatures
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, 'decimal' AS target_type, count("median_age") AS present,
       count(*) FILTER (WHERE "median_age" IS NOT NULL AND NOT coalesce(TRY_CAST(trim("median_age", ' ') AS DECIMAL(38,18)) IS NOT NULL, false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, 'int' AS target_type, count("male_population") AS present,
       count(*) FILTER (WHERE "male_population" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("male_population", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("male_population", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, 'int' AS target_type, count("female_population") AS present,
       count(*) FILTER (WHERE "female_population" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("female_population", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("female_population", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, 'int' AS target_type, count("total_population") AS present,
       count(*) FILTER (WHERE "total_population" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("total_population", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("total_population", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, 'int' AS target_type, count("number_of_veterans") AS present,
       count(*) FILTER (WHERE "number_of_veterans" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("number_of_veterans", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("number_of_veterans", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, 'int' AS target_type, count("foreign_born") AS present,
       count(*) FILTER (WHERE "foreign_born" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("foreign_born", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("foreign_born", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, 'decimal' AS target_type, count("average_household_size") AS present,
       count(*) FILTER (WHERE "average_household_size" IS NOT NULL AND NOT coalesce(TRY_CAST(trim("average_household_size", ' ') AS DECIMAL(38,18)) IS NOT NULL, false)) AS failed FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, 'int' AS target_type, count("count") AS present,
       count(*) FILTER (WHERE "count" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("count", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("count", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM city_demographics
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, 'int' AS target_type, count("elevation_ft") AS present,
       count(*) FILTER (WHERE "elevation_ft" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("elevation_ft", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("elevation_ft", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM airport_codes
UNION ALL
SELECT 'country_codes' AS table_name, 'code' AS column_name, 'int' AS target_type, count("code") AS present,
       count(*) FILTER (WHERE "code" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("code", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("code", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM country_codes
UNION ALL
SELECT 'travel_modes' AS table_name, 'mode_id' AS column_name, 'int' AS target_type, count("mode_id") AS present,
       count(*) FILTER (WHERE "mode_id" IS NOT NULL AND NOT coalesce((regexp_full_match(trim("mode_id", ' '), '[+-]?[0-9]+') AND TRY_CAST(trim("mode_id", ' ') AS INTEGER) IS NOT NULL), false)) AS failed FROM travel_modes
