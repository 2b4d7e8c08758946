SELECT CAST(sum("count") AS BIGINT) AS total_visitors,
       CAST(coalesce(sum("count") FILTER (WHERE port_cd IN (SELECT code FROM port_codes)), 0) AS BIGINT) AS listed_visitors,
       CAST(coalesce(sum("count") FILTER (WHERE port_cd IN (SELECT iata_cd FROM ports)), 0) AS BIGINT) AS matched_visitors,
       coalesce(sum("count") FILTER (WHERE port_cd IN (SELECT iata_cd FROM ports)), 0) / sum("count") AS matched_share,
       count(DISTINCT port_cd) FILTER (WHERE port_cd NOT IN (SELECT iata_cd FROM ports)) AS unmatched_ports
FROM fact
