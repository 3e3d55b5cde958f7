WITH reports AS (
    SELECT report_id, coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS readable,
           if(readable, try_cast(replace(body, 'NaN', 'null') AS JSON), NULL) AS j
    FROM archived_reports
)
SELECT report_id, readable,
       (j ->> 'n')::BIGINT AS n, (j ->> 'iters')::INT AS iters, (j ->> 'n_trimmed')::BIGINT AS n_trimmed,
       (j ->> '$.trim_range[0]')::DOUBLE AS trim_lo, (j ->> '$.trim_range[1]')::DOUBLE AS trim_hi,
       (j ->> 'deff')::DOUBLE AS deff, (j ->> 'eff_n')::DOUBLE AS eff_n,
       (j ->> 'weight_min')::DOUBLE AS weight_min, (j ->> 'weight_max')::DOUBLE AS weight_max,
       (j ->> 'weight_std')::DOUBLE AS weight_std,
       (j ->> '$.support.unweighted')::DOUBLE AS unweighted, (j ->> '$.support.weighted')::DOUBLE AS weighted,
       (j ->> '$.support.true_pop')::DOUBLE AS true_pop, (j ->> '$.support.moe_95')::DOUBLE AS moe_95
FROM reports
