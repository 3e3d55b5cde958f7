WITH quotas AS (
    SELECT wave_id, var_name, category, ceil(round(target_n * pop_share, 6))::BIGINT AS quota
    FROM waves JOIN pop_targets ON target_n > 0 AND var_name != 'income'
), arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY wave_id, var_name, category ORDER BY received_at) AS place
    FROM (SELECT DISTINCT * FROM responses) UNPIVOT (category FOR var_name IN (age, gender, educ, region))
)
SELECT wave_id, var_name, category, quota, count(place) AS n, greatest(quota - n, 0) AS shortfall,
       max(received_at) FILTER (place = quota) AS filled_at
FROM quotas LEFT JOIN arrivals USING (wave_id, var_name, category)
GROUP BY wave_id, var_name, category, quota
