SELECT DATE '1960-01-01' + CAST(d AS INTEGER) AS day, state_cd, CAST(sum(coalesce("count", 0)) AS BIGINT) AS number_of_visitors
FROM (SELECT state_cd, "count", unnest(range(arr_dt_cd, depdate + 1)) AS d FROM fact
      WHERE arr_dt_cd IS NOT NULL AND depdate >= arr_dt_cd) GROUP BY 1, 2
