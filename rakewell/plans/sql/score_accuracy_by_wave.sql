WITH ranked AS (
    SELECT *, (rank() OVER model + count(*) OVER model) / 2 AS mid_rank
    FROM {{bought_scores}} WINDOW model AS (PARTITION BY wave_id, model_name ORDER BY score)
)
SELECT wave_id, model_name, count(*) AS n, avg(y) AS observed, avg(score) AS mean_score,
       avg(pow(score - y, 2)) AS brier,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM ranked
GROUP BY wave_id, model_name
