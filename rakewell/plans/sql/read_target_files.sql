SELECT file_id, var_pos, var_name, cat_pos, category, pop_share
FROM {{target_file_entries}}
WHERE readable AND category IS NOT NULL
