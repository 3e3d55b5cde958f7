WITH interviews AS MATERIALIZED {{weighted_interviews}}, levels AS (
    SELECT wave_id, unnest([0, 1, 2, 5, 10]) AS trim_pct,
           unnest(quantile_cont(raked, [0e0, 0.01, 0.02, 0.05, 0.10])) AS low,
           unnest(quantile_cont(raked, [1e0, 0.99, 0.98, 0.95, 0.90])) AS high
    FROM interviews GROUP BY wave_id
), variants AS (
    SELECT wave_id, trim_pct, age, gender, educ, region, y, least(greatest(raked, low), high) AS w
    FROM interviews JOIN levels USING (wave_id)
), gaps AS (
    SELECT wave_id, trim_pct, abs(coalesce(sum(w) FILTER (value = category), 0) / sum(w) - pop_share) AS gap
    FROM variants UNPIVOT INCLUDE NULLS (value FOR variable IN (age, gender, educ, region))
    JOIN pop_targets ON var_name = variable
    GROUP BY wave_id, trim_pct, var_name, category, pop_share
)
SELECT wave_id, trim_pct, 1 + var_pop(w) / pow(avg(w), 2) AS deff, if(worst < 1e-6, 0, worst) AS max_gap,
       sum(w * y) / sum(w) FILTER (y IS NOT NULL) AS support
FROM variants JOIN (SELECT wave_id, trim_pct, max(gap) AS worst FROM gaps GROUP BY ALL) USING (wave_id, trim_pct)
GROUP BY wave_id, trim_pct, worst
