SELECT delivery_id,
       bool_or(line_no = 1 AND regexp_replace(raw_line, '^\x{FEFF}', '')
           = 'respondent_id,age,gender,educ,region,income,q1_policy_likert,q1_support_binary,q2_worry,'
             || 'q3_financial_stress,q4_econ_confidence,support_prob') AS header_ok,
       count(*) FILTER (line_no != 1) AS n_lines, count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'shape') AS n_bad_shape, count(*) FILTER (outcome = 'id') AS n_no_id,
       count(*) FILTER (outcome = 'number') AS n_bad_number,
       n_accepted - count(DISTINCT f[1]) FILTER (outcome = 'accepted') AS n_repeated
FROM {{judged_lines}}
GROUP BY delivery_id
