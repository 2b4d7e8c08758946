SELECT v.visa_type, CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f JOIN visa v ON f.visa_type_id = v.visa_type_id
GROUP BY v.visa_type
ORDER BY number_of_visitors DESC, v.visa_type
LIMIT 5
