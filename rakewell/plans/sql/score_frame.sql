WITH models AS (
    SELECT list(score_coefs) AS terms FROM score_coefs
), terms AS (
    SELECT *, unnest((SELECT terms FROM models), recursive := true) FROM panel_members
)
SELECT person_id, model_name,
       sum(if(feature = 'intercept' OR category = CASE var_name WHEN 'age' THEN age WHEN 'gender' THEN gender
           WHEN 'educ' THEN educ WHEN 'region' THEN region WHEN 'income' THEN income END, coef, 0)) AS log_odds,
       1 / (1 + exp(-log_odds)) AS probability
FROM terms
GROUP BY person_id, model_name
