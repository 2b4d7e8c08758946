SELECT f.arr_year, f.arr_month, f.airline, f.port_cd, p.place AS port_place, p.state_cd AS port_state,
       count(DISTINCT f.fltno) AS flights, count(*) AS records,
       CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f LEFT JOIN port_labels p ON f.port_cd = p.code
GROUP BY 1, 2, 3, 4, 5, 6
