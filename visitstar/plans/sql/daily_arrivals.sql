SELECT arr_date, records, number_of_visitors,
       CAST(sum(number_of_visitors) OVER (ORDER BY arr_date NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM (SELECT arr_date, count(*) AS records, CAST(sum("count") AS BIGINT) AS number_of_visitors FROM fact GROUP BY 1)
