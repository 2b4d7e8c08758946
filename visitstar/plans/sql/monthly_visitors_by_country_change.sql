SELECT m.country_cd, m.arr_year, m.arr_month, m.number_of_visitors,
       CAST(coalesce(p.number_of_visitors, 0) AS BIGINT) AS previous_visitors,
       CAST(m.number_of_visitors - coalesce(p.number_of_visitors, 0) AS BIGINT) AS change
FROM (SELECT country_cd, arr_year, arr_month, CAST(sum("count") AS BIGINT) AS number_of_visitors FROM fact GROUP BY 1, 2, 3) m
LEFT JOIN (SELECT country_cd, arr_year, arr_month, CAST(sum("count") AS BIGINT) AS number_of_visitors FROM fact GROUP BY 1, 2, 3) p
  ON m.country_cd IS NOT DISTINCT FROM p.country_cd
 AND p.arr_year * 12 + p.arr_month = m.arr_year * 12 + m.arr_month - 1
