SELECT airline, arr_year, arr_month, count(DISTINCT fltno) AS flights, CAST(sum("count") AS BIGINT) AS number_of_visitors
FROM fact GROUP BY 1, 2, 3
