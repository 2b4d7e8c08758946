SELECT f.arr_year, f.arr_month, m.mode_type, CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f LEFT JOIN modes m ON f.mode_id = m.mode_id GROUP BY 1, 2, 3
