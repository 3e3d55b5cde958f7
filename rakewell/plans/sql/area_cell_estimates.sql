WITH used AS (
    SELECT area_id, income, y, ensemble, w / avg(w) OVER (PARTITION BY wave_id) AS v
    FROM {{supplier_weighted}} JOIN {{valid_member_scores}} USING (person_id)
    WHERE y IS NOT NULL AND area_id IS NOT NULL AND income IN ('Under $40k', '$40k–$80k', 'Over $80k')
), cells AS (
    SELECT area_id, income, count(*) AS n, sum(v * y) / sum(v) AS observed, sum(v * ensemble) / sum(v) AS predicted,
           (SELECT round(count(*) * sum(v * v) / pow(sum(v), 2), 4) FROM used) AS deff
    FROM used GROUP BY area_id, income HAVING n >= 10
)
SELECT area_id, income, n, observed, predicted, greatest(predicted - m, 0) AS ci_lo, least(predicted + m, 1) AS ci_hi
FROM (SELECT *, 1.96 * sqrt(predicted * (1 - predicted) / greatest(n / deff, 1)) AS m FROM cells)
