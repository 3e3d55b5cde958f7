SELECT wave_id, respondent_id, age, gender, educ, q2_worry, q1_support_binary AS supports_policy
FROM responses
WHERE region = 'South' AND income = '$40k–$80k' AND q1_support_binary IS NOT NULL
