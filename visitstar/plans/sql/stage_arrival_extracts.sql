SELECT *, TRY_CAST(floor(i94yr) AS INTEGER) AS year, TRY_CAST(floor(i94mon) AS INTEGER) AS month FROM arrivals
