WITH listed AS (
    SELECT wave_id, iters, converged, n,
           (SELECT category FROM pop_targets WHERE var_name = 'age' AND category = age) AS a,
           (SELECT category FROM pop_targets WHERE var_name = 'gender' AND category = gender) AS g,
           (SELECT category FROM pop_targets WHERE var_name = 'educ' AND category = educ) AS e,
           (SELECT category FROM pop_targets WHERE var_name = 'region' AND category = region) AS r
    FROM {{rake_cell_weights}}
)
SELECT wave_id, iters, converged, sum(if(a || g || e || r IS NULL, n, 0))::BIGINT AS n_unmatched,
       (SELECT count(*) FROM pop_targets WHERE var_name != 'income')
           - count(DISTINCT a) - count(DISTINCT g) - count(DISTINCT e) - count(DISTINCT r) AS n_empty,
       if(converged, 'info', 'warning') AS severity
FROM listed
GROUP BY wave_id, iters, converged
