SELECT f.cic_id, f.arr_date, c.arr_weekday, v.visa_type, co.country_nm, co.avg_temperature,
       m.mode_type, p.port_type, p.port_name, r.total_population AS state_population, f."count"
FROM fact f
LEFT JOIN calendar c ON f.arr_dt_cd = c.arr_dt_cd
LEFT JOIN visa v ON f.visa_type_id = v.visa_type_id
LEFT JOIN countries co ON f.country_cd = co.country_cd
LEFT JOIN modes m ON f.mode_id = m.mode_id
LEFT JOIN ports p ON f.port_cd = p.iata_cd
LEFT JOIN state_rollup r ON f.state_cd = r.state_cd
