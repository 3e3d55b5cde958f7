SELECT wave_id, study_id, wave_no, weighted AS support, moe_95, deff,
       lag(wave_id) OVER study AS prev_wave_id,
       weighted - lag(weighted) OVER study AS support_change,
       deff - lag(deff) OVER study AS deff_change,
       sqrt(pow(moe_95, 2) + pow(lag(moe_95) OVER study, 2)) AS change_moe,
       abs(support_change) > change_moe AS significant
FROM {{weight_stats_report}} JOIN waves USING (wave_id)
WHERE weighted IS NOT NULL
WINDOW study AS (PARTITION BY study_id ORDER BY wave_no)
