WITH used AS (
    SELECT *, count(*) OVER wave * sum(w * w) OVER wave / pow(sum(w) OVER wave, 2) AS deff
    FROM {{supplier_weighted}} WHERE y IS NOT NULL WINDOW wave AS (PARTITION BY wave_id)
)
SELECT wave_id, q3_financial_stress AS stress_level, count(*) AS n, sum(w * y) / sum(w) AS support,
       1.96 * sqrt(support * (1 - support) / greatest(n / max(deff), 1)) AS moe
FROM used
WHERE q3_financial_stress BETWEEN 1 AND 5
GROUP BY wave_id, stress_level
