WITH reports AS {{read_archived_reports}}
SELECT report_id, 'deff' AS subject, deff AS measured,
       CASE WHEN deff > 2 THEN 'error' WHEN deff <= 1.5 THEN 'pass' ELSE 'warning' END AS severity
FROM reports WHERE readable
UNION ALL SELECT report_id, 'moe_95', moe_95, if(moe_95 <= 0.04e0, 'pass', 'warning') FROM reports WHERE readable
UNION ALL SELECT report_id, 'body', NULL, 'error' FROM reports WHERE NOT readable
