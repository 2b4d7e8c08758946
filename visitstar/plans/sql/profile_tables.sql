SELECT 'arrivals' AS table_name, 'cicid' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("cicid") AS nulls, count(DISTINCT "cicid") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94yr") AS nulls, count(DISTINCT "i94yr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94mon") AS nulls, count(DISTINCT "i94mon") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94cit") AS nulls, count(DISTINCT "i94cit") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94res") AS nulls, count(DISTINCT "i94res") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("i94port") AS nulls, count(DISTINCT "i94port") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("arrdate") AS nulls, count(DISTINCT "arrdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94mode") AS nulls, count(DISTINCT "i94mode") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("i94addr") AS nulls, count(DISTINCT "i94addr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("depdate") AS nulls, count(DISTINCT "depdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94bir") AS nulls, count(DISTINCT "i94bir") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("i94visa") AS nulls, count(DISTINCT "i94visa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("count") AS nulls, count(DISTINCT "count") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("dtadfile") AS nulls, count(DISTINCT "dtadfile") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("visapost") AS nulls, count(DISTINCT "visapost") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("occup") AS nulls, count(DISTINCT "occup") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("entdepa") AS nulls, count(DISTINCT "entdepa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("entdepd") AS nulls, count(DISTINCT "entdepd") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("entdepu") AS nulls, count(DISTINCT "entdepu") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("matflag") AS nulls, count(DISTINCT "matflag") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("biryear") AS nulls, count(DISTINCT "biryear") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("dtaddto") AS nulls, count(DISTINCT "dtaddto") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("gender") AS nulls, count(DISTINCT "gender") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("insnum") AS nulls, count(DISTINCT "insnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("airline") AS nulls, count(DISTINCT "airline") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("admnum") AS nulls, count(DISTINCT "admnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("fltno") AS nulls, count(DISTINCT "fltno") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("visatype") AS nulls, count(DISTINCT "visatype") AS distinct_values FROM arrivals
UNION ALL
SELECT 'city_temperatures' AS table_name, 'dt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("dt") AS nulls, count(DISTINCT "dt") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperature' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("AverageTemperature") AS nulls, count(DISTINCT "AverageTemperature") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("AverageTemperatureUncertainty") AS nulls, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'City' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("City") AS nulls, count(DISTINCT "City") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Country' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Country") AS nulls, count(DISTINCT "Country") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Latitude' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Latitude") AS nulls, count(DISTINCT "Latitude") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Longitude' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Longitude") AS nulls, count(DISTINCT "Longitude") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("city") AS nulls, count(DISTINCT "city") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("state") AS nulls, count(DISTINCT "state") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("median_age") AS nulls, count(DISTINCT "median_age") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("male_population") AS nulls, count(DISTINCT "male_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("female_population") AS nulls, count(DISTINCT "female_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("total_population") AS nulls, count(DISTINCT "total_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("number_of_veterans") AS nulls, count(DISTINCT "number_of_veterans") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("foreign_born") AS nulls, count(DISTINCT "foreign_born") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("average_household_size") AS nulls, count(DISTINCT "average_household_size") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("state_code") AS nulls, count(DISTINCT "state_code") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("race") AS nulls, count(DISTINCT "race") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("count") AS nulls, count(DISTINCT "count") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("ident") AS nulls, count(DISTINCT "ident") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("type") AS nulls, count(DISTINCT "type") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("name") AS nulls, count(DISTINCT "name") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("elevation_ft") AS nulls, count(DISTINCT "elevation_ft") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("continent") AS nulls, count(DISTINCT "continent") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("iso_country") AS nulls, count(DISTINCT "iso_country") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("iso_region") AS nulls, count(DISTINCT "iso_region") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("municipality") AS nulls, count(DISTINCT "municipality") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("gps_code") AS nulls, count(DISTINCT "gps_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("iata_code") AS nulls, count(DISTINCT "iata_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("local_code") AS nulls, count(DISTINCT "local_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("coordinates") AS nulls, count(DISTINCT "coordinates") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'country_codes' AS table_name, 'code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("code") AS nulls, count(DISTINCT "code") AS distinct_values FROM country_codes
UNION ALL
SELECT 'country_codes' AS table_name, 'Name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Name") AS nulls, count(DISTINCT "Name") AS distinct_values FROM country_codes
UNION ALL
SELECT 'travel_modes' AS table_name, 'mode_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("mode_id") AS nulls, count(DISTINCT "mode_id") AS distinct_values FROM travel_modes
UNION ALL
SELECT 'travel_modes' AS table_name, 'mode_type' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("mode_type") AS nulls, count(DISTINCT "mode_type") AS distinct_values FROM travel_modes
UNION ALL
SELECT 'port_codes' AS table_name, 'code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("code") AS nulls, count(DISTINCT "code") AS distinct_values FROM port_codes
UNION ALL
SELECT 'port_codes' AS table_name, 'address' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("address") AS nulls, count(DISTINCT "address") AS distinct_values FROM port_codes
UNION ALL
SELECT 'port_codes' AS table_name, 'state_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("state_cd") AS nulls, count(DISTINCT "state_cd") AS distinct_values FROM port_codes
UNION ALL
SELECT 'label_lines' AS table_name, 'line_no' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("line_no") AS nulls, count(DISTINCT "line_no") AS distinct_values FROM label_lines
UNION ALL
SELECT 'label_lines' AS table_name, 'line' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("line") AS nulls, count(DISTINCT "line") AS distinct_values FROM label_lines
