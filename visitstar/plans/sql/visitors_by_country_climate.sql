SELECT f.country_cd, c.country_nm, c.avg_temperature, f.number_of_visitors,
       f.number_of_visitors / sum(f.number_of_visitors) OVER () AS share
FROM (SELECT country_cd, CAST(sum("count") AS BIGINT) AS number_of_visitors FROM fact GROUP BY 1) f
LEFT JOIN countries c ON f.country_cd = c.country_cd
