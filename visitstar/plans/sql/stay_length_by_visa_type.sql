SELECT v.visa_type, count(*) AS trips, avg(f.depdate - f.arr_dt_cd) AS avg_stay_days,
       CAST(max(f.depdate - f.arr_dt_cd) AS INTEGER) AS max_stay_days
FROM fact f JOIN visa v ON f.visa_type_id = v.visa_type_id
WHERE f.depdate IS NOT NULL AND f.depdate - f.arr_dt_cd >= 0
GROUP BY 1
