SELECT wave_id, region, t.category AS income, count(*) FILTER (r.income = t.category) AS n, n >= 10 AS reportable
FROM responses AS r JOIN pop_targets AS t ON t.var_name = 'income' AND r.region IS NOT NULL
GROUP BY wave_id, region, t.category
