SELECT r.region, CAST(coalesce(sum(f."count"), 0) AS BIGINT) AS number_of_visitors
FROM fact f LEFT JOIN country_regions r ON TRY_CAST(r.code AS INTEGER) = f.country_cd GROUP BY 1
