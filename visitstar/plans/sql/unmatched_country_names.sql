SELECT 'code_list' AS side, Name AS name, TRY_CAST(trim(code, ' ') AS INTEGER) AS code, CAST(0 AS BIGINT) AS readings
FROM country_codes WHERE lower(Name) NOT IN (SELECT lower(Country) FROM city_temperatures)
UNION ALL
SELECT 'temperatures', lower(Country), NULL, count(*)
FROM city_temperatures WHERE lower(Country) NOT IN (SELECT lower(Name) FROM country_codes)
GROUP BY lower(Country)
