SELECT wave_id, respondent_id,
       CASE WHEN p <= 0.18e0 THEN 0 WHEN p <= 0.38e0 THEN 1 WHEN p <= 0.58e0 THEN 2 WHEN p <= 0.78e0 THEN 3
            WHEN p IS NOT NULL THEN 4 END AS likert_level,
       ['Strongly oppose', 'Somewhat oppose', 'Neither', 'Somewhat support', 'Strongly support'][likert_level + 1]
           AS likert_label,
       if(p IS NULL, NULL, round_even(least(greatest((1 - p) * 3 + 2, 1), 5), 0))::INT AS stress_rating,
       if(p IS NULL, NULL, round_even(least(greatest(p * 3 + 1, 1), 5), 0))::INT AS confidence_rating
FROM (SELECT *, if(isnan(support_prob), NULL, support_prob) AS p FROM responses)
