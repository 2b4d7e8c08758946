SELECT CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender, CAST(sum("count") AS BIGINT) AS number_of_visitors
FROM fact GROUP BY 1
