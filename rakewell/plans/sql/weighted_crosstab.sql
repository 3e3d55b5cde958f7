WITH used AS (
    SELECT wave_id, w, age, gender, educ, region, income, COLUMNS('^q[134]_')::VARCHAR,
           count(*) OVER wave * sum(w * w) OVER wave / pow(sum(w) OVER wave, 2) AS deff
    FROM {{supplier_weighted}} WINDOW wave AS (PARTITION BY wave_id)
), pairs AS (
    SELECT wave_id, var_name, category, question, answer, count(*) AS n, sum(w) AS mass, max(deff) AS deff
    FROM (FROM used UNPIVOT (category FOR var_name IN (age, gender, educ, region, income)))
    UNPIVOT (answer FOR question IN (q1_policy_likert, q3_financial_stress, q4_econ_confidence))
    GROUP BY wave_id, var_name, category, question, answer
)
SELECT wave_id, var_name, category, question, answer, n, (sum(n) OVER base)::BIGINT AS base_n,
       mass / sum(mass) OVER base AS share, 1.96 * sqrt(share * (1 - share) / greatest(base_n / deff, 1)) AS moe
FROM pairs
WINDOW base AS (PARTITION BY wave_id, var_name, category, question)
