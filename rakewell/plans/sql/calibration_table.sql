WITH interviews AS MATERIALIZED {{weighted_interviews}}, shares AS (
    SELECT wave_id, t.var_name, t.category,
           count(*) FILTER (value = t.category) / count(*) AS raw_share,
           coalesce(sum(weight) FILTER (value = t.category), 0) / sum(weight) AS weighted_share,
           pop_share, weighted_share - pop_share AS gap, abs(gap) < 0.005e0 AS ok
    FROM interviews UNPIVOT INCLUDE NULLS (value FOR variable IN (age, gender, educ, region))
    JOIN pop_targets AS t ON t.var_name = variable
    GROUP BY wave_id, t.var_name, t.category, pop_share
)
SELECT *, bool_and(ok) OVER (PARTITION BY wave_id) AS all_ok FROM shares
