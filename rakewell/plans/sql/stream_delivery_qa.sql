WITH records AS (
    SELECT delivery_id,
           [(count(*) - known) / count(*) FOR known IN [
               count(age), count(gender), count(educ), count(region), count(income),
               count(q1_support_binary), count(q3_financial_stress), count(q4_econ_confidence)]] AS rates,
           count(*) FILTER (q1_support_binary NOT BETWEEN 0 AND 1 OR q3_financial_stress NOT BETWEEN 1 AND 5
                            OR q4_econ_confidence NOT BETWEEN 1 AND 5) AS impossible
    FROM {{ingest_deliveries}} GROUP BY delivery_id
)
SELECT delivery_id, n_accepted, n_lines - n_accepted AS n_rejected,
       coalesce(len([r FOR r IN rates IF r > 0.15e0]), 0)::INT AS n_critical,
       coalesce(len([r FOR r IN rates IF r > 0.05e0 AND r <= 0.15e0]), 0)::INT AS n_elevated,
       coalesce(impossible, 0) AS n_out_of_range,
       if(n_critical + n_out_of_range > 0, 'FAIL', 'PASS') AS status
FROM {{delivery_audit}} LEFT JOIN records USING (delivery_id)
