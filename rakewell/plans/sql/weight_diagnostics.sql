SELECT wave_id, count(w) AS n, count(*) - count(w) AS n_unusable,
       min(w) AS weight_min, max(w) AS weight_max, avg(w) AS weight_mean, stddev_pop(w) AS weight_std,
       quantile_cont(w, 0.05e0) AS p05, quantile_cont(w, 0.5e0) AS p50, quantile_cont(w, 0.95e0) AS p95,
       1 + pow(weight_std / weight_mean, 2) AS deff, round_even(n / deff, 1) AS eff_n, eff_n / n AS efficiency
FROM (SELECT wave_id, if(isfinite(base_weight) AND base_weight > 0, base_weight, NULL) AS w FROM responses)
GROUP BY wave_id
