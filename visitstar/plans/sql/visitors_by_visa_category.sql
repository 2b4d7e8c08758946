SELECT CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_category,
       CAST(sum(TRY_CAST(floor("count") AS INTEGER)) AS BIGINT) AS number_of_visitors
FROM kept GROUP BY 1
