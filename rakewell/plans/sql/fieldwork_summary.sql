SELECT wave_id, count(respondent_id) AS n_rows, count(DISTINCT respondent_id) AS n_interviews,
       count(*) FILTER (q1_support_binary IN (0, 1)) AS n_answered,
       count(*) FILTER (q1_support_binary = 1) AS n_support,
       n_support / nullif(n_answered, 0) AS support_rate,
       (n_rows - count(income)) / nullif(n_rows, 0) AS income_missing_rate,
       n_interviews >= target_n AS target_met
FROM waves LEFT JOIN responses USING (wave_id)
GROUP BY wave_id, target_n
