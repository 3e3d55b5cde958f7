SELECT wave_id, var_name, category, count(*) AS n, n / sum(n) OVER (PARTITION BY wave_id, var_name) AS share
FROM (SELECT wave_id, age, gender, educ, region, income, COLUMNS('^q[1-4]_')::VARCHAR FROM responses)
UNPIVOT (category FOR var_name IN (age, gender, educ, region, income, q1_policy_likert, q2_worry,
                                   q1_support_binary, q3_financial_stress, q4_econ_confidence))
GROUP BY wave_id, var_name, category
