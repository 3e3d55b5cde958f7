SELECT person_id, 1e0 AS intercept,
       if(age = '35-49', 1e0, 0) AS age_35_49, if(age = '50-64', 1e0, 0) AS age_50_64,
       if(age = '65+', 1e0, 0) AS age_65plus, if(gender = 'Man', 1e0, 0) AS gender_man,
       if(educ = 'Some college', 1e0, 0) AS educ_some_coll, if(educ = 'Bachelor+', 1e0, 0) AS educ_bach_plus,
       if(region = 'South', 1e0, 0) AS region_south, if(region = 'Midwest', 1e0, 0) AS region_midwest,
       if(income = '$40k–$80k', 1e0, 0) AS income_mid, if(income = 'Over $80k', 1e0, 0) AS income_high
FROM panel_members
