SELECT visatype, count(*) AS records,
       count(*) FILTER (WHERE depdate IS NULL OR isnan(depdate)) AS no_departure,
       count(*) FILTER (WHERE depdate IS NULL OR isnan(depdate)) / count(*) AS share
FROM arrivals WHERE visatype IS NOT NULL GROUP BY 1
