WITH scaled AS (
    SELECT wave_id, respondent_id, w / avg(w) OVER (PARTITION BY wave_id) AS normalized
    FROM (SELECT *, if(isfinite(base_weight) AND base_weight > 0, base_weight, NULL) AS w FROM responses)
), bounds AS (
    SELECT wave_id, quantile_cont(normalized, 0.05e0) AS low, quantile_cont(normalized, 0.95e0) AS high
    FROM scaled GROUP BY wave_id
), clamped AS (
    SELECT *, if(normalized IS NULL, NULL, least(greatest(normalized, low), high)) AS c
    FROM scaled JOIN bounds USING (wave_id)
)
SELECT wave_id, respondent_id, normalized, c / avg(c) OVER (PARTITION BY wave_id) AS weight,
       normalized < low - 1e-9 OR normalized > high + 1e-9 AS trimmed
FROM clamped
