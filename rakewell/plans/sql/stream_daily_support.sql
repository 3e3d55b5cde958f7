WITH interviews AS (
    SELECT DISTINCT wave_id, respondent_id, epoch_us(completed_at) AS completed, epoch_us(received_at) AS received,
           q1_support_binary AS y, if(isfinite(base_weight) AND base_weight > 0 AND y IN (0, 1), base_weight, NULL) AS w
    FROM responses WHERE completed_at IS NOT NULL
)
SELECT wave_id, make_timestamp(completed)::DATE AS field_day, count(*) AS n,
       count(*) FILTER (received - completed > 48 * 3600 * 1e6) AS n_late, count(w) AS n_used,
       sum(w * y) / sum(w) AS support, 1.96 * sqrt(support * (1 - support) * sum(w * w)) / sum(w) AS moe
FROM interviews
GROUP BY wave_id, field_day
