SELECT cic_id, arr_date, DATE '1960-01-01' + depdate AS dep_date,
       depdate - arr_dt_cd AS stay_days,
       CASE WHEN depdate - arr_dt_cd IS NULL THEN NULL ELSE depdate - arr_dt_cd < 0 END AS departs_before_arrival
FROM fact
