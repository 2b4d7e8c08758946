SELECT TRY_CAST(trim(c.code, ' ') AS INTEGER) AS country_cd, c.Name AS country_nm,
       CAST(CAST(sign(m.t) * ((abs(m.t) * 2 + 10 * m.n) // (20 * m.n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_temperature
FROM country_codes c LEFT JOIN (
    SELECT lower(Country) AS country,
           CAST(sum(TRY_CAST(trim(AverageTemperature, ' ') AS DECIMAL(18,3))) * 1000 AS HUGEINT) AS t,
           count(TRY_CAST(trim(AverageTemperature, ' ') AS DECIMAL(18,3))) AS n
    FROM city_temperatures GROUP BY 1 HAVING count(TRY_CAST(trim(AverageTemperature, ' ') AS DECIMAL(18,3))) > 0) m
  ON lower(c.Name) = m.country
