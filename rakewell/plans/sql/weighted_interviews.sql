-- Every response with its valid answer y, its normalised raked weight, its wave's bounds and its final weight.
WITH normalized AS (
    SELECT r.*, if(q1_support_binary IN (0, 1), q1_support_binary, NULL) AS y, iters, converged,
           c.weight / avg(c.weight) OVER (PARTITION BY r.wave_id) AS raked
    FROM responses AS r
    JOIN {{rake_cell_weights}} AS c
      ON r.wave_id = c.wave_id AND r.age IS NOT DISTINCT FROM c.age AND r.gender IS NOT DISTINCT FROM c.gender
     AND r.educ IS NOT DISTINCT FROM c.educ AND r.region IS NOT DISTINCT FROM c.region
), bounds AS (
    SELECT wave_id, quantile_cont(raked, 0.05e0) AS trim_lo, quantile_cont(raked, 0.95e0) AS trim_hi
    FROM normalized GROUP BY wave_id
), clamped AS (
    SELECT *, least(greatest(raked, trim_lo), trim_hi) AS clamped FROM normalized JOIN bounds USING (wave_id)
)
SELECT *, clamped / avg(clamped) OVER (PARTITION BY wave_id) AS weight FROM clamped
