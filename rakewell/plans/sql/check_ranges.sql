SELECT wave_id, subject,
       count(*) FILTER (NOT if(subject = 'q1_support_binary', x BETWEEN 0 AND 1, x BETWEEN 1 AND 5)) AS n_bad,
       if(n_bad > 0, 'error', 'pass') AS severity
FROM responses UNPIVOT INCLUDE NULLS (x FOR subject IN (q1_support_binary, q3_financial_stress, q4_econ_confidence))
GROUP BY wave_id, subject
