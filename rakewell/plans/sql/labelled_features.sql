-- Every response's fifteen features, and its answer where that is a valid label.
SELECT wave_id, respondent_id, if(q1_support_binary IN (0, 1), q1_support_binary, NULL) AS label,
       if(age = '35-49', 1e0, 0) AS age_35_49, if(age = '50-64', 1e0, 0) AS age_50_64,
       if(age = '65+', 1e0, 0) AS age_65plus, if(gender = 'Man', 1e0, 0) AS gender_man,
       if(educ = 'Some college', 1e0, 0) AS educ_some_coll, if(educ = 'Bachelor+', 1e0, 0) AS educ_bach_plus,
       if(region = 'Midwest', 1e0, 0) AS region_midwest, if(region = 'South', 1e0, 0) AS region_south,
       if(region = 'West', 1e0, 0) AS region_west,
       (income = '$40k–$80k')::DOUBLE AS income_mid, (income = 'Over $80k')::DOUBLE AS income_high,
       q3_financial_stress::DOUBLE AS financial_stress, q4_econ_confidence::DOUBLE AS econ_confidence,
       if(q2_worry = 'Wages not keeping up', 1e0, 0) AS worry_wages,
       if(q2_worry = 'Job loss / automation', 1e0, 0) AS worry_jobs
FROM responses
