SELECT wave_id, subject, count(*) AS n, count(*) - count(value) AS n_missing, n_missing / n AS missing_rate,
       CASE WHEN 100 * n_missing > 15 * n THEN 'error' WHEN 100 * n_missing > 5 * n THEN 'warning' ELSE 'info' END
           AS severity
FROM (SELECT wave_id, age, gender, educ, region, income, COLUMNS('^q[134]_')::VARCHAR FROM responses)
UNPIVOT INCLUDE NULLS (value FOR subject IN (age, gender, educ, region, income,
                                             q1_support_binary, q3_financial_stress, q4_econ_confidence))
GROUP BY wave_id, subject
