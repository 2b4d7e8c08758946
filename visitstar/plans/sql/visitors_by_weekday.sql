SELECT c.arr_weekday, CAST(sum(f."count") AS BIGINT) AS number_of_visitors,
       count(DISTINCT f.arr_date) AS days,
       sum(f."count") / count(DISTINCT f.arr_date) AS avg_visitors_per_day
FROM fact f JOIN calendar c ON f.arr_dt_cd = c.arr_dt_cd GROUP BY 1
