SELECT citizenship_cd, residence_cd, count(*) AS records, CAST(sum(c) AS BIGINT) AS number_of_visitors
FROM (SELECT TRY_CAST(floor(i94cit) AS INTEGER) AS citizenship_cd, TRY_CAST(floor(i94res) AS INTEGER) AS residence_cd, TRY_CAST(floor("count") AS INTEGER) AS c FROM kept
      WHERE i94cit IS NOT NULL AND NOT isnan(i94cit))
WHERE citizenship_cd <> residence_cd
GROUP BY 1, 2
