SELECT wave_id, item, grouping(region) = 1 AS is_total, region, count(*) AS n,
       avg(x) AS raw_mean, sum(w * x) / sum(w) AS weighted_mean
FROM {{supplier_weighted}} UNPIVOT (x FOR item IN (q1_support_binary, q3_financial_stress, q4_econ_confidence))
WHERE if(item = 'q1_support_binary', x BETWEEN 0 AND 1, x BETWEEN 1 AND 5)
GROUP BY GROUPING SETS ((wave_id, item, region), (wave_id, item))
