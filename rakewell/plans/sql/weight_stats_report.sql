SELECT wave_id, count(*) AS n, max(iters) AS iters,
       count(*) FILTER (raked < trim_lo - 1e-9 OR raked > trim_hi + 1e-9) AS n_trimmed,
       max(trim_lo) AS trim_lo, max(trim_hi) AS trim_hi,
       1 + pow(stddev_pop(weight) / avg(weight), 2) AS deff, round_even(n / deff, 1) AS eff_n,
       min(weight) AS weight_min, max(weight) AS weight_max, stddev_pop(weight) AS weight_std,
       avg(y) AS unweighted, sum(weight * y) / sum(weight) FILTER (y IS NOT NULL) AS weighted,
       avg(support_prob) FILTER (isfinite(support_prob)) AS true_pop,
       1.96 * sqrt(abs(weighted * (1 - weighted)) / eff_n) AS moe_95
FROM {{weighted_interviews}}
GROUP BY wave_id
