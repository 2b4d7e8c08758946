SELECT CASE WHEN age_of_respondent BETWEEN 0 AND 12 THEN 'Children'
            WHEN age_of_respondent > 12 AND age_of_respondent <= 60 THEN 'Youngster'
            WHEN age_of_respondent > 60 THEN 'Elder' END AS type_visitor, CAST(sum("count") AS BIGINT) AS number_of_visitors
FROM fact GROUP BY 1
