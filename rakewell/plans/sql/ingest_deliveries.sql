SELECT delivery_id, line_no, wave_id, f[1] AS respondent_id, f[2] AS age, f[3] AS gender, f[4] AS educ,
       f[5] AS region, f[6] AS income, f[7] AS q1_policy_likert, try_cast(f[8] AS INT) AS q1_support_binary,
       f[9] AS q2_worry, try_cast(f[10] AS INT) AS q3_financial_stress, try_cast(f[11] AS INT) AS q4_econ_confidence,
       try_cast(nullif(f[12], 'NaN') AS DOUBLE) AS support_prob
FROM {{judged_lines}}
WHERE outcome = 'accepted'
