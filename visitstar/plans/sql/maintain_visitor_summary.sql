SELECT year(day)::INTEGER AS arr_year, month(day)::INTEGER AS arr_month,
       CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
       CASE WHEN age BETWEEN 0 AND 12 THEN 'Children' WHEN age > 12 AND age <= 60 THEN 'Youngster'
            WHEN age > 60 THEN 'Elder' END AS type_visitor,
       port_type, visatype AS visa_type, count(*) AS records,
       CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS number_of_visitors
FROM (SELECT *, DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS day, TRY_CAST(floor(i94bir) AS INTEGER) AS age,
             TRY_CAST(floor("count") AS INTEGER) AS visitors,
             row_number() OVER (PARTITION BY cicid ORDER BY floor(i94mon), visatype, i94res, i94port, arrdate, i94mode,
                                i94addr, depdate, i94bir, "count", biryear, gender, airline, fltno) AS version
      FROM complete WHERE i94mon >= 1 AND i94mon < 13) r
LEFT JOIN ports p ON r.i94port = p.iata_cd
WHERE version = 1 GROUP BY 1, 2, 3, 4, 5, 6
