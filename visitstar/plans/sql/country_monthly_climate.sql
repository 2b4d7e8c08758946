SELECT country, CAST(month(CAST(dt AS DATE)) AS INTEGER) AS month, count(*) AS readings,
       CAST(avg(temperature) AS DOUBLE) AS mean_temperature,
       CAST(min(year(CAST(dt AS DATE))) AS INTEGER) AS first_year,
       CAST(max(year(CAST(dt AS DATE))) AS INTEGER) AS last_year
FROM readings GROUP BY 1, 2
