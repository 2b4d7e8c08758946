SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
       CASE WHEN "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL THEN 'empty' ELSE 'incomplete' END AS reason,
       CASE WHEN "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL THEN NULL ELSE concat_ws(',', CASE WHEN "cicid" IS NULL THEN 'cicid' END, CASE WHEN "visatype" IS NULL THEN 'visatype' END, CASE WHEN "i94res" IS NULL THEN 'i94res' END, CASE WHEN "i94port" IS NULL THEN 'i94port' END, CASE WHEN "arrdate" IS NULL THEN 'arrdate' END, CASE WHEN "i94mode" IS NULL THEN 'i94mode' END, CASE WHEN "i94addr" IS NULL THEN 'i94addr' END, CASE WHEN "depdate" IS NULL THEN 'depdate' END, CASE WHEN "i94bir" IS NULL THEN 'i94bir' END, CASE WHEN "count" IS NULL THEN 'count' END, CASE WHEN "biryear" IS NULL THEN 'biryear' END, CASE WHEN "gender" IS NULL THEN 'gender' END, CASE WHEN "airline" IS NULL THEN 'airline' END, CASE WHEN "fltno" IS NULL THEN 'fltno' END) END AS missing
FROM arrivals WHERE NOT ("cicid" IS NOT NULL AND "visatype" IS NOT NULL AND "i94res" IS NOT NULL AND "i94port" IS NOT NULL AND "arrdate" IS NOT NULL AND "i94mode" IS NOT NULL AND "i94addr" IS NOT NULL AND "depdate" IS NOT NULL AND "i94bir" IS NOT NULL AND "count" IS NOT NULL AND "biryear" IS NOT NULL AND "gender" IS NOT NULL AND "airline" IS NOT NULL AND "fltno" IS NOT NULL)
UNION ALL
SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype", 'duplicate' AS reason, NULL AS missing FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cicid
        ORDER BY visatype, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
                 "count", biryear, gender, airline, fltno,
                 i94yr NULLS FIRST, i94mon NULLS FIRST, i94cit NULLS FIRST,
                 i94visa NULLS FIRST, dtadfile NULLS FIRST, visapost NULLS FIRST,
                 occup NULLS FIRST, entdepa NULLS FIRST, entdepd NULLS FIRST,
                 entdepu NULLS FIRST, matflag NULLS FIRST, dtaddto NULLS FIRST,
                 insnum NULLS FIRST, admnum NULLS FIRST) AS rn
    FROM complete) WHERE rn > 1
