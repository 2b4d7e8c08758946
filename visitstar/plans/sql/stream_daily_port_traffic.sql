SELECT DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arr_date, i94port AS port_cd,
       count(*) AS records, CAST(sum(coalesce(TRY_CAST(floor("count") AS BIGINT), 0)) AS BIGINT) AS visitors
FROM arrivals
WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND i94port IS NOT NULL
GROUP BY 1, 2
