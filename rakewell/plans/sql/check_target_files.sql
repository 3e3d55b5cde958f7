WITH variables AS (
    SELECT file_id, var_name, count(category) AS categories,
           count(pop_share) < count(*) OR min(pop_share) < 0 OR abs(sum(pop_share) - 1) > 1e-6 AS bad
    FROM {{target_file_entries}} WHERE readable GROUP BY file_id, var_name
), files AS (
    SELECT file_id, count(var_name)::INT AS n_vars, sum(categories)::INT AS n_categories,
           (count(var_name) FILTER (bad))::INT AS n_bad_vars,
           (4 - count(*) FILTER (var_name IN ('age', 'gender', 'educ', 'region')))::INT AS n_missing_vars
    FROM variables GROUP BY file_id
)
SELECT file_id, n_vars IS NOT NULL AS readable, n_vars, n_categories, n_bad_vars, n_missing_vars,
       coalesce(n_bad_vars + n_missing_vars = 0, false) AS usable
FROM target_files LEFT JOIN files USING (file_id)
