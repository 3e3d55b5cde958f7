SELECT wave_id, var_name, category, count(*) AS n, 'warning' AS severity
FROM responses UNPIVOT (category FOR var_name IN (age, gender, educ, region, income))
GROUP BY wave_id, var_name, category
HAVING n < 50
