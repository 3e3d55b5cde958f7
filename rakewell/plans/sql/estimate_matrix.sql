WITH used AS (
    SELECT *, count(*) OVER wave * sum(w * w) OVER wave / pow(sum(w) OVER wave, 2) AS deff
    FROM {{supplier_weighted}} WHERE support_prob BETWEEN 0 AND 1 AND NOT isnan(support_prob)
    WINDOW wave AS (PARTITION BY wave_id)
), cells AS (
    SELECT wave_id, region, income, sum(w * support_prob) / sum(w) AS p,
           1.96 * sqrt(p * (1 - p) / greatest(count(*) / max(deff), 1)) AS m,
           greatest(p - m, 0) AS lo, least(p + m, 1) AS hi
    FROM used GROUP BY wave_id, region, income HAVING count(*) >= 10
)
SELECT wave_id, region, low.p AS low_est, low.lo AS low_lo, low.hi AS low_hi,
       mid.p AS mid_est, mid.lo AS mid_lo, mid.hi AS mid_hi, high.p AS high_est, high.lo AS high_lo, high.hi AS high_hi
FROM (SELECT DISTINCT wave_id, region FROM used WHERE region IS NOT NULL)
LEFT JOIN (FROM cells WHERE income = 'Under $40k') AS low USING (wave_id, region)
LEFT JOIN (FROM cells WHERE income = '$40k–$80k') AS mid USING (wave_id, region)
LEFT JOIN (FROM cells WHERE income = 'Over $80k') AS high USING (wave_id, region)
