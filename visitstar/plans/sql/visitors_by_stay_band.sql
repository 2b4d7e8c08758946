SELECT CASE WHEN s < 0 THEN 'negative' WHEN s = 0 THEN 'same day' WHEN s <= 7 THEN '1-7'
            WHEN s <= 30 THEN '8-30' WHEN s <= 90 THEN '31-90' WHEN s <= 180 THEN '91-180'
            WHEN s > 180 THEN 'over 180' END AS stay_band,
       count(*) AS records, CAST(sum("count") AS BIGINT) AS number_of_visitors
FROM (SELECT *, depdate - arr_dt_cd AS s FROM fact) GROUP BY 1
