SELECT wave_id, age, gender, educ, region, n, w AS weight, sweep AS iters, delta < 1e-8 AS converged
FROM {{raking_sweeps}}
WHERE delta < 1e-8 OR sweep = 100
