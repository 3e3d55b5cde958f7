WITH interviews AS (
    SELECT *, 1 + var_pop(weight) OVER (PARTITION BY wave_id) AS deff FROM {{weighted_interviews}}
)
SELECT wave_id, var_name, category, count(*) AS n, sum(weight * y) / sum(weight) AS support,
       1.96 * sqrt(abs(support * (1 - support)) / greatest(n / max(deff), 1)) AS moe
FROM interviews UNPIVOT (category FOR var_name IN (age, educ, income, region))
WHERE y IS NOT NULL
GROUP BY wave_id, var_name, category
