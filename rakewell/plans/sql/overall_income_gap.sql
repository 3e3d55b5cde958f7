SELECT wave_id, count(y) FILTER (low) AS n_low, count(y) FILTER (high) AS n_high,
       sum(weight * y) FILTER (low) / sum(weight) FILTER (low AND y IS NOT NULL) AS support_low,
       sum(weight * y) FILTER (high) / sum(weight) FILTER (high AND y IS NOT NULL) AS support_high,
       support_low - support_high AS gap
FROM (
    SELECT wave_id, weight, income = 'Under $40k' AS low, income = 'Over $80k' AS high,
           CASE WHEN q1_support_binary IN (0, 1) THEN q1_support_binary END AS y
    FROM {{weighted_interviews}}
)
GROUP BY wave_id
