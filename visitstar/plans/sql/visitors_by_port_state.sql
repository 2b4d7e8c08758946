SELECT p.state_cd AS port_state, CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f LEFT JOIN port_labels p ON f.port_cd = p.code GROUP BY 1
