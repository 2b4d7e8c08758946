SELECT CAST(floor(cicid) AS BIGINT) AS cicid, count(*) AS rows,
       count(DISTINCT (cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate,
                       i94bir, i94visa, "count", dtadfile, visapost, occup, entdepa, entdepd, entdepu,
                       matflag, biryear, dtaddto, gender, insnum, airline, admnum, fltno, visatype)) AS distinct_rows,
       count(*) FILTER (WHERE cicid IS NOT NULL AND visatype IS NOT NULL AND i94res IS NOT NULL
           AND i94port IS NOT NULL AND arrdate IS NOT NULL AND i94mode IS NOT NULL
           AND i94addr IS NOT NULL AND depdate IS NOT NULL AND i94bir IS NOT NULL
           AND "count" IS NOT NULL AND biryear IS NOT NULL AND gender IS NOT NULL
           AND airline IS NOT NULL AND fltno IS NOT NULL) AS complete_rows
FROM arrivals WHERE cicid IS NOT NULL GROUP BY arrivals.cicid HAVING count(*) > 1
