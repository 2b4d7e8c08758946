SELECT f.state_cd, f.number_of_visitors, r.total_population AS state_population,
       CASE WHEN r.total_population IS NOT NULL AND r.total_population <> 0
            THEN 1000.0 * f.number_of_visitors / r.total_population END AS visitors_per_1000
FROM (SELECT state_cd, CAST(sum("count") AS BIGINT) AS number_of_visitors FROM fact GROUP BY 1) f
LEFT JOIN state_rollup r ON f.state_cd = r.state_cd
