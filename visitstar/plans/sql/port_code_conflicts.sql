SELECT a.iata_code, count(*) AS airfields, count(DISTINCT a.type) AS types,
       any_value(p.ident) AS kept_ident, any_value(p.port_type) AS kept_type
FROM airport_codes a JOIN ports p ON a.iata_code = p.iata_cd
WHERE length(a.iata_code) = 3
GROUP BY a.iata_code HAVING count(*) > 1
