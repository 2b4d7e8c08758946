SELECT country_cd, country_nm, avg_temperature FROM countries
