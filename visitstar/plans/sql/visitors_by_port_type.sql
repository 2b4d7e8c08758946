SELECT p.port_type, CAST(sum(f."count") AS BIGINT) AS number_of_visitors
FROM fact f JOIN ports p ON f.port_cd = p.iata_cd GROUP BY 1
