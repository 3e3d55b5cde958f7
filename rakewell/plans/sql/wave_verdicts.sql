-- Each wave's statistics and quality verdict, without the wording of its messages.
WITH tallies AS (
    SELECT wave_id, count(*) FILTER (severity = 'pass') AS n_passed,
           count(*) FILTER (severity = 'warning') AS n_warnings, count(*) FILTER (severity = 'error') AS n_errors,
           if(n_errors > 0, 'FAIL', 'PASS') AS status,
           max(measured) FILTER (subject = 'stress_support') AS stress_support_r, 0.04e0 AS target_moe
    FROM {{graded_findings}} GROUP BY wave_id
)
FROM tallies JOIN {{weight_stats_report}} USING (wave_id)
