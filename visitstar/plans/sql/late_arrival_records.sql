SELECT extract_year, extract_month, count(*) AS late_rows, min(arrival) AS earliest_arrival,
       CAST(max(month_start - arrival) AS INTEGER) AS max_days_early
FROM (SELECT TRY_CAST(floor(i94yr) AS INTEGER) AS extract_year, TRY_CAST(floor(i94mon) AS INTEGER) AS extract_month,
             DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arrival,
             make_date(TRY_CAST(floor(i94yr) AS INTEGER), TRY_CAST(floor(i94mon) AS INTEGER), 1) AS month_start
      FROM arrivals
      WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND arrdate IS NOT NULL AND NOT isnan(arrdate))
WHERE arrival < month_start
GROUP BY 1, 2
