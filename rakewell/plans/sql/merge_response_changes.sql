WITH deciding AS (
    FROM response_changes WHERE change_kind IN ('upsert', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY wave_id, respondent_id ORDER BY changed_at DESC, change_id DESC) = 1
), upserts AS (
    FROM deciding WHERE change_kind = 'upsert'
)
SELECT wave_id, respondent_id, age, gender, educ, region, income, COLUMNS('^q[1-4]_'), origin
FROM (
    SELECT DISTINCT *, 'kept' AS origin FROM responses ANTI JOIN deciding USING (wave_id, respondent_id)
    UNION ALL BY NAME SELECT *, 'updated' AS origin FROM upserts SEMI JOIN responses USING (wave_id, respondent_id)
    UNION ALL BY NAME SELECT *, 'inserted' AS origin FROM upserts ANTI JOIN responses USING (wave_id, respondent_id)
)
