-- Reference definitions (DuckDB) of the warehouse tables as a first load into
-- an empty warehouse stores them, written independently of the Spark plans.
-- Each reference query is this list of CTEs followed by its own SELECT.
complete AS (
    SELECT * FROM arrivals
    WHERE cicid IS NOT NULL AND visatype IS NOT NULL AND i94res IS NOT NULL
      AND i94port IS NOT NULL AND arrdate IS NOT NULL AND i94mode IS NOT NULL
      AND i94addr IS NOT NULL AND depdate IS NOT NULL AND i94bir IS NOT NULL
      AND "count" IS NOT NULL AND biryear IS NOT NULL AND gender IS NOT NULL
      AND airline IS NOT NULL AND fltno IS NOT NULL
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cicid
            ORDER BY visatype, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
                     "count", biryear, gender, airline, fltno,
                     i94yr NULLS FIRST, i94mon NULLS FIRST, i94cit NULLS FIRST,
                     i94visa NULLS FIRST, dtadfile NULLS FIRST, visapost NULLS FIRST,
                     occup NULLS FIRST, entdepa NULLS FIRST, entdepd NULLS FIRST,
                     entdepu NULLS FIRST, matflag NULLS FIRST, dtaddto NULLS FIRST,
                     insnum NULLS FIRST, admnum NULLS FIRST) AS rn
        FROM complete) WHERE rn = 1
),
visa AS (
    SELECT visatype AS visa_type, row_number() OVER (ORDER BY visatype) AS visa_type_id
    FROM (SELECT DISTINCT visatype FROM arrivals WHERE visatype IS NOT NULL)
),
fact_base AS (
    SELECT CAST(floor(cicid) AS BIGINT) AS cic_id,
           visatype,
           TRY_CAST(floor(i94res) AS INTEGER) AS country_cd,
           i94port AS port_cd,
           TRY_CAST(floor(arrdate) AS INTEGER) AS arr_dt_cd,
           TRY_CAST(floor(i94mode) AS INTEGER) AS mode_id,
           i94addr AS state_cd,
           TRY_CAST(floor(depdate) AS INTEGER) AS depdate,
           TRY_CAST(floor(i94bir) AS INTEGER) AS age_of_respondent,
           TRY_CAST(floor("count") AS INTEGER) AS "count",
           TRY_CAST(floor(biryear) AS INTEGER) AS birth_year,
           gender, airline, fltno
    FROM kept
),
fact AS (
    SELECT f.cic_id, v.visa_type_id, f.country_cd, f.port_cd, f.arr_dt_cd, f.mode_id, f.state_cd,
           f.depdate, f.age_of_respondent, f."count", f.birth_year, f.gender, f.airline, f.fltno,
           DATE '1960-01-01' + f.arr_dt_cd AS arr_date,
           CAST(month(DATE '1960-01-01' + f.arr_dt_cd) AS INTEGER) AS arr_month,
           CAST(year(DATE '1960-01-01' + f.arr_dt_cd) AS INTEGER) AS arr_year
    FROM fact_base f LEFT JOIN visa v ON f.visatype = v.visa_type
),
calendar AS (
    SELECT arr_dt_cd, d AS arr_date,
           CAST(day(d) AS INTEGER) AS arr_day, CAST(month(d) AS INTEGER) AS arr_month,
           CAST(year(d) AS INTEGER) AS arr_year, CAST(weekofyear(d) AS INTEGER) AS arr_week,
           dayname(d) AS arr_weekday
    FROM (SELECT DISTINCT CAST(floor(arrdate) AS INTEGER) AS arr_dt_cd,
                 DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS d
          FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate))
),
ports AS (
    SELECT iata_code AS iata_cd, type AS port_type, name AS port_name,
           TRY_CAST(trim(elevation_ft, ' ') AS INTEGER) AS elevation, continent, iso_country,
           iso_region, municipality, coordinates, ident
    FROM (SELECT *, row_number() OVER (
              PARTITION BY iata_code
              ORDER BY type NULLS LAST, name NULLS LAST, elevation_ft NULLS LAST,
                       continent NULLS LAST, iso_country NULLS LAST, iso_region NULLS LAST,
                       municipality NULLS LAST, coordinates NULLS LAST, ident NULLS FIRST) AS rn
          FROM airport_codes WHERE length(iata_code) = 3) WHERE rn = 1
),
modes AS (
    SELECT TRY_CAST(trim(mode_id, ' ') AS INTEGER) AS mode_id, mode_type FROM travel_modes
),
readings AS (
    SELECT dt, City, lower(Country) AS country,
           min(TRY_CAST(trim(AverageTemperature, ' ') AS DECIMAL(18,3))) AS temperature
    FROM city_temperatures
    WHERE TRY_CAST(trim(AverageTemperature, ' ') AS DECIMAL(18,3)) IS NOT NULL
    GROUP BY 1, 2, 3
),
country_means AS (
    SELECT country, CAST(sum(temperature) * 1000 AS HUGEINT) AS t, count(*) AS n
    FROM readings GROUP BY 1
),
countries AS (
    SELECT TRY_CAST(trim(c.code, ' ') AS INTEGER) AS country_cd, c.Name AS country_nm,
           CAST(CAST(sign(m.t) * ((abs(m.t) * 2 + 10 * m.n) // (20 * m.n)) AS DECIMAL(18,0)) * 0.01
                AS DECIMAL(10,2)) AS avg_temperature
    FROM country_codes c LEFT JOIN country_means m ON lower(c.Name) = m.country
),
demo_present AS (
    SELECT * FROM city_demographics
    WHERE NOT (median_age IS NULL AND male_population IS NULL AND female_population IS NULL
               AND total_population IS NULL AND number_of_veterans IS NULL
               AND foreign_born IS NULL AND average_household_size IS NULL AND "count" IS NULL)
),
demo_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city, state, state_code, race
            ORDER BY median_age NULLS LAST, male_population NULLS LAST,
                     female_population NULLS LAST, total_population NULLS LAST,
                     number_of_veterans NULLS LAST, foreign_born NULLS LAST,
                     average_household_size NULLS LAST, "count" NULLS LAST) AS rn
        FROM demo_present) WHERE rn = 1
),
demographics AS (
    SELECT row_number() OVER (ORDER BY city, state, state_code, race) AS id,
           city, state, state_code AS state_cd, race,
           TRY_CAST(trim(median_age, ' ') AS DECIMAL(10,2)) AS median_age,
           TRY_CAST(trim(male_population, ' ') AS INTEGER) AS male_population,
           TRY_CAST(trim(female_population, ' ') AS INTEGER) AS female_population,
           TRY_CAST(trim(total_population, ' ') AS INTEGER) AS total_population,
           TRY_CAST(trim(number_of_veterans, ' ') AS INTEGER) AS number_of_veterans,
           TRY_CAST(trim(foreign_born, ' ') AS INTEGER) AS foreign_born,
           TRY_CAST(trim(average_household_size, ' ') AS DECIMAL(10,2)) AS avg_household_size,
           TRY_CAST(trim("count", ' ') AS INTEGER) AS "count"
    FROM demo_rows
),
state_rollup AS (
    SELECT state_cd, min(state) AS state, count(*) AS cities,
           CAST(sum(tp) AS BIGINT) AS total_population, CAST(sum(fb) AS BIGINT) AS foreign_born,
           CAST(sum(nv) AS BIGINT) AS number_of_veterans
    FROM (SELECT state_cd, city, min(state) AS state, max(total_population) AS tp,
                 max(foreign_born) AS fb, max(number_of_veterans) AS nv
          FROM demographics GROUP BY state_cd, city)
    GROUP BY state_cd
),
label_text AS (
    SELECT regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '(?s)/\*.*?\*/', '', 'g') AS text
    FROM label_lines
),
label_blocks AS (
    SELECT unnest(regexp_extract_all(text, '(?is)\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:[^'';]|''[^'']*'')*);', 1)) AS name,
           unnest(regexp_extract_all(text, '(?is)\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:[^'';]|''[^'']*'')*);', 2)) AS body
    FROM label_text
),
label_pairs AS (
    SELECT name,
           unnest(regexp_extract_all(body, '(''[^'']*(?:''''[^'']*)*''|[^\s='';]+)\s*=\s*''([^'']*(?:''''[^'']*)*)''', 1)) AS raw_code,
           unnest(regexp_extract_all(body, '(''[^'']*(?:''''[^'']*)*''|[^\s='';]+)\s*=\s*''([^'']*(?:''''[^'']*)*)''', 2)) AS raw_label
    FROM label_blocks
),
code_lists AS (
    SELECT regexp_replace(name, '^\$', '') AS list_name,
           trim(replace(CASE WHEN raw_code LIKE '''%''' AND length(raw_code) >= 2
                             THEN substr(raw_code, 2, length(raw_code) - 2) ELSE raw_code END,
                        '''''', ''''), ' ') AS code,
           trim(replace(raw_label, '''''', ''''), ' ') AS label,
           starts_with(name, '$') AS text_codes
    FROM label_pairs
),
states AS (
    SELECT code, label FROM code_lists WHERE list_name = 'addrl'
),
port_split AS (
    SELECT code, label, status, s,
           CASE WHEN strpos(s, ',') > 0
                THEN trim(substr(s, length(s) - strpos(reverse(s), ',') + 2), ' ')
                ELSE regexp_extract(s, '([^ ]*)$', 1) END AS cand,
           CASE WHEN strpos(s, ',') > 0
                THEN substr(s, 1, length(s) - strpos(reverse(s), ','))
                ELSE substr(s, 1, length(s) - length(regexp_extract(s, '([^ ]*)$', 1))) END AS before_cand,
           CASE WHEN strpos(s, ',') > 0
                THEN substr(s, 1, length(s) - strpos(reverse(s), ','))
                ELSE s END AS no_state_place
    FROM (SELECT code, label,
                 CASE WHEN starts_with(label, 'No PORT Code') THEN 'unassigned'
                      WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
                      ELSE 'valid' END AS status,
                 trim(regexp_replace(regexp_replace(label, '\s*\([^()]*\)\s*$', ''), '\s*#.*$', ''), ' ') AS s
          FROM (SELECT code, regexp_replace(address, '^[ \t]+|[ \t]+$', '', 'g') AS label FROM port_codes))
),
port_labels AS (
    SELECT p.code,
           CASE WHEN p.status = 'valid' AND st.code IS NOT NULL
                THEN trim(regexp_replace(trim(p.before_cand, ' '), ',$', ''), ' ')
                WHEN p.status = 'valid' THEN p.no_state_place END AS place,
           CASE WHEN p.status = 'valid' AND st.code IS NOT NULL THEN st.code END AS state_cd,
           p.status
    FROM port_split p
    LEFT JOIN (SELECT DISTINCT code FROM states WHERE code <> '99') st ON p.cand = st.code
)
