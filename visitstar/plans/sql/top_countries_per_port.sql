SELECT port_cd, CAST(rnk AS INTEGER) AS rank, country_cd, number_of_visitors FROM (
    SELECT port_cd, country_cd, CAST(sum("count") AS BIGINT) AS number_of_visitors,
           row_number() OVER (PARTITION BY port_cd ORDER BY sum("count") DESC, country_cd NULLS LAST) AS rnk
    FROM fact GROUP BY 1, 2) WHERE rnk <= 3
