SELECT arr_dt_cd, arr_date, arr_day, arr_month, arr_year, arr_week, arr_weekday FROM calendar
