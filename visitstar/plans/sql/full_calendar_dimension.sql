SELECT CAST(d AS INTEGER) AS arr_dt_cd, DATE '1960-01-01' + CAST(d AS INTEGER) AS arr_date,
       CAST(day(DATE '1960-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS arr_day,
       CAST(month(DATE '1960-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS arr_month,
       CAST(year(DATE '1960-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS arr_year,
       CAST(weekofyear(DATE '1960-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS arr_week,
       dayname(DATE '1960-01-01' + CAST(d AS INTEGER)) AS arr_weekday,
       d IN (SELECT arr_dt_cd FROM calendar) AS has_arrivals
FROM (SELECT unnest(range((SELECT min(arr_dt_cd) FROM calendar), (SELECT max(arr_dt_cd) FROM calendar) + 1)) AS d)
