SELECT DISTINCT wave_id, sweep, if(s.delta < 1e-8, 0, s.delta) AS delta, s.delta < 1e-8 AS converged
FROM {{raking_sweeps}} AS s
