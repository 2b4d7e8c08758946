SELECT CASE WHEN s.code IS NOT NULL THEN f.state_cd WHEN f.state_cd IS NOT NULL THEN '99' END AS state_cd,
       CASE WHEN s.code IS NOT NULL THEN s.label WHEN f.state_cd IS NOT NULL THEN 'All Other Codes' END AS state_name,
       CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f LEFT JOIN states s ON f.state_cd = s.code GROUP BY 1, 2
