WITH shares AS (
    SELECT area_id, var_name, category, var_pos, cat_pos,
           sum(if(value = category, persons, 0)) / sum(persons) AS pop_share
    FROM population_cells UNPIVOT (value FOR variable IN (age, gender, educ, region, income))
    JOIN pop_targets ON var_name = variable
    GROUP BY area_id, var_name, category, var_pos, cat_pos
    HAVING sum(persons) > 0
)
SELECT area_id, 'full' AS doc_name, * EXCLUDE (area_id) FROM shares
UNION ALL
SELECT area_id, 'raking', * EXCLUDE (area_id) FROM shares WHERE var_name != 'income'
