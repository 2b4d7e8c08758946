SELECT arr_year, arr_month, CAST(rnk AS INTEGER) AS rank, port_cd, number_of_visitors FROM (
    SELECT arr_year, arr_month, port_cd, CAST(sum("count") AS BIGINT) AS number_of_visitors,
           row_number() OVER (PARTITION BY arr_year, arr_month ORDER BY sum("count") DESC, port_cd) AS rnk
    FROM fact GROUP BY 1, 2, 3) WHERE rnk <= 3
