SELECT r.* EXCLUDE (delivery_id, line_no), delivery_id, line_no
FROM {{ingest_deliveries}} AS r
JOIN (SELECT DISTINCT delivery_id, line_no, received_at FROM delivery_lines) USING (delivery_id, line_no)
QUALIFY row_number() OVER (PARTITION BY wave_id, respondent_id
                           ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
