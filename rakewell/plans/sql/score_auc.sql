WITH ranked AS (
    SELECT *, (rank() OVER model + count(*) OVER model) / 2 AS mid_rank
    FROM {{bought_scores}} WINDOW model AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg,
       (sum(y * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (VALUES ('score_a'), ('score_b'), ('ensemble')) AS models (model_name) LEFT JOIN ranked USING (model_name)
GROUP BY model_name
