SELECT wave_id, n, iters, deff, weighted, moe_95, n_warnings, n_errors, status FROM {{wave_verdicts}}
