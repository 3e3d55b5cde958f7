SELECT wave_id, deff, eff_n, eff_n / n AS efficiency, weight_min, weight_max,
       CASE WHEN round(deff, 4) > 2 THEN 'error' WHEN round(deff, 4) > 1.5 THEN 'warning' ELSE 'pass' END AS severity
FROM {{weight_stats_report}}
