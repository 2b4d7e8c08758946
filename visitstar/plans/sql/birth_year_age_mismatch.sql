SELECT * FROM (
    SELECT CAST(floor(cicid) AS BIGINT) AS cic_id, TRY_CAST(floor(i94bir) AS INTEGER) AS age_of_respondent,
           TRY_CAST(floor(biryear) AS INTEGER) AS birth_year, TRY_CAST(floor(i94yr) AS INTEGER) AS extract_year,
           TRY_CAST(floor(i94yr) AS INTEGER) - TRY_CAST(floor(biryear) AS INTEGER) - TRY_CAST(floor(i94bir) AS INTEGER) AS difference
    FROM kept WHERE i94yr IS NOT NULL)
WHERE difference NOT IN (0, 1)
