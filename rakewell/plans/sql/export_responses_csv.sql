SELECT wave_id, nullif(respondent_id, '') AS respondent_id, nullif(age, '') AS age, nullif(gender, '') AS gender,
       nullif(educ, '') AS educ, nullif(region, '') AS region, nullif(income, '') AS income,
       nullif(q1_policy_likert, '') AS q1_policy_likert, q1_support_binary, nullif(q2_worry, '') AS q2_worry,
       q3_financial_stress, q4_econ_confidence, if(isnan(support_prob), NULL, support_prob) AS support_prob
FROM responses
