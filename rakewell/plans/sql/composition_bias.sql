SELECT wave_id, var_name, category, count(*) FILTER (value = category) AS n, n / count(*) AS sample_share,
       pop_share, sample_share - pop_share AS gap, sample_share / pop_share AS ratio,
       if(gap > 0, 'over', 'under') AS direction, abs(gap) > 0.05e0 AS flagged
FROM responses UNPIVOT INCLUDE NULLS (value FOR variable IN (age, educ, income))
JOIN pop_targets ON var_name = variable
GROUP BY wave_id, var_name, category, pop_share
