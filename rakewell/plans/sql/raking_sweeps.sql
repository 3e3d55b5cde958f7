-- Every cell's weight after every sweep of its wave, and the largest change in that sweep.
WITH RECURSIVE cells AS (
    SELECT wave_id, age, gender, educ, region, count(*) AS n, sum(count(*)) OVER (PARTITION BY wave_id) AS size
    FROM responses
    GROUP BY wave_id, age, gender, educ, region
), sweeps AS (
    SELECT cells.*,
           (SELECT pop_share * size FROM pop_targets WHERE var_name = 'age' AND category = age) AS age_total,
           (SELECT pop_share * size FROM pop_targets WHERE var_name = 'gender' AND category = gender) AS gender_total,
           (SELECT pop_share * size FROM pop_targets WHERE var_name = 'educ' AND category = educ) AS educ_total,
           (SELECT pop_share * size FROM pop_targets WHERE var_name = 'region' AND category = region) AS region_total,
           0 AS sweep, 1e0 AS w, 1e0 AS delta
    FROM cells
    UNION ALL
    SELECT wave_id, age, gender, educ, region, n, size, age_total, gender_total, educ_total, region_total,
           sweep + 1, w4, max(abs(w4 - w)) OVER (PARTITION BY wave_id)
    FROM (SELECT *, w3 * coalesce(region_total / sum(n * w3) OVER (PARTITION BY wave_id, region), 1) AS w4
    FROM (SELECT *, w2 * coalesce(educ_total / sum(n * w2) OVER (PARTITION BY wave_id, educ), 1) AS w3
    FROM (SELECT *, w1 * coalesce(gender_total / sum(n * w1) OVER (PARTITION BY wave_id, gender), 1) AS w2
    FROM (SELECT *, w * coalesce(age_total / sum(n * w) OVER (PARTITION BY wave_id, age), 1) AS w1
    FROM sweeps WHERE delta >= 1e-8 AND sweep < 100))))
)
SELECT wave_id, age, gender, educ, region, n, sweep, w, delta FROM sweeps WHERE sweep > 0
