WITH filled AS (
    SELECT wave_id, respondent_id,
           coalesce(COLUMNS('^(income|financial|econ)_'), median(COLUMNS('^(income|financial|econ)_')) OVER wave),
           list_count([income_mid, income_high, financial_stress, econ_confidence]) AS known
    FROM {{labelled_features}}
    WINDOW wave AS (PARTITION BY wave_id)
)
SELECT * EXCLUDE (known),
       (list_count([income_mid, income_high, financial_stress, econ_confidence]) - known)::INT AS n_filled
FROM filled
