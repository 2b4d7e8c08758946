WITH b AS (SELECT *, TRY_CAST(floor(i94mon) AS INTEGER) AS m FROM arrivals
           WHERE TRY_CAST(floor(i94mon) AS INTEGER) BETWEEN 1 AND 12),
     fk AS (SELECT DISTINCT cicid, m FROM b WHERE "cicid" IS NOT NULL AND "visatype" IS NOT NULL AND "i94res" IS NOT NULL AND "i94port" IS NOT NULL AND "arrdate" IS NOT NULL AND "i94mode" IS NOT NULL AND "i94addr" IS NOT NULL AND "depdate" IS NOT NULL AND "i94bir" IS NOT NULL AND "count" IS NOT NULL AND "biryear" IS NOT NULL AND "gender" IS NOT NULL AND "airline" IS NOT NULL AND "fltno" IS NOT NULL),
     ff AS (SELECT cicid, min(m) AS first_m FROM fk GROUP BY cicid)
SELECT months.month,
       (SELECT count(*) FROM fk JOIN ff USING (cicid) WHERE fk.m = months.month AND ff.first_m = months.month) AS fact_added,
       (SELECT count(*) FROM fk JOIN ff USING (cicid) WHERE fk.m = months.month AND ff.first_m < months.month) AS fact_skipped,
       (SELECT count(*) FROM (SELECT visatype, min(m) AS first_m FROM b WHERE visatype IS NOT NULL GROUP BY visatype) v
         WHERE v.first_m = months.month) AS visa_added,
       (SELECT count(*) FROM (SELECT TRY_CAST(floor(arrdate) AS INTEGER) AS d, min(m) AS first_m FROM b
                              WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) GROUP BY 1) x
         WHERE x.first_m = months.month) AS dates_added
FROM (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month) months
