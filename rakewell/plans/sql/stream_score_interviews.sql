SELECT wave_id, respondent_id, 1 / (1 + exp(-coalesce(sum(coef), 0))) AS probability,
       if(q1_support_binary IN (0, 1), q1_support_binary - probability, NULL) AS residual
FROM (SELECT DISTINCT * FROM responses)
LEFT JOIN score_coefs
  ON model_name = 'current'
 AND (feature = 'intercept' OR category = CASE var_name WHEN 'age' THEN age WHEN 'gender' THEN gender
          WHEN 'educ' THEN educ WHEN 'region' THEN region WHEN 'income' THEN income END)
GROUP BY wave_id, respondent_id, q1_support_binary
