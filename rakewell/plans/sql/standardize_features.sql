WITH filled AS (
    SELECT wave_id, respondent_id, label,
           coalesce(COLUMNS(* EXCLUDE (wave_id, respondent_id, label)),
                    median(COLUMNS(* EXCLUDE (wave_id, respondent_id, label))) FILTER (label IS NOT NULL) OVER ())
    FROM {{labelled_features}}
)
SELECT wave_id, respondent_id,
       coalesce((COLUMNS(* EXCLUDE (wave_id, respondent_id, label))
                 - avg(COLUMNS(* EXCLUDE (wave_id, respondent_id, label))) FILTER (label IS NOT NULL) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (wave_id, respondent_id, label)))
                         FILTER (label IS NOT NULL) OVER (), 0), 0)
FROM filled
