-- The findings of all seven checks, without the wording of their messages.
SELECT wave_id, 'missingness' AS check_name, subject, missing_rate AS measured, severity FROM {{check_missingness}}
UNION ALL SELECT wave_id, 'range', subject, n_bad, severity FROM {{check_ranges}}
UNION ALL SELECT wave_id, 'consistency', subject, correlation, severity FROM {{check_consistency}}
UNION ALL SELECT wave_id, 'weights', 'deff', deff, severity FROM {{check_weights}}
UNION ALL SELECT wave_id, 'cell_size', var_name || '=' || category, n, severity FROM {{check_cell_sizes}}
UNION ALL SELECT wave_id, 'precision', 'moe_95', moe_95, severity FROM {{check_moe}}
UNION ALL SELECT wave_id, 'calibration', var_name || '=' || category, gap, severity FROM {{check_calibration}}
