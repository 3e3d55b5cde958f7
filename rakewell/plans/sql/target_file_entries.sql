-- Every file, variable and category, with whether the whole file is readable. Empty ones keep a row.
WITH documents AS (
    SELECT file_id, try_cast(body AS JSON) AS j FROM target_files
), variables AS (
    SELECT file_id, j, position - 1 AS var_pos, entry.key AS var_name, coalesce(entry.value, 'null') AS shares
    FROM documents
    LEFT JOIN unnest(map_entries(try_cast(j AS MAP(VARCHAR, JSON)))) WITH ORDINALITY AS v (entry, position) ON true
)
SELECT file_id, var_pos::INT AS var_pos, var_name, (position - 1)::INT AS cat_pos, entry.key AS category,
       try_cast(entry.value AS DOUBLE) AS pop_share,
       bool_and(coalesce(json_type(j) = 'OBJECT', false)
                AND (var_name IS NULL OR json_type(shares) = 'OBJECT')
                AND regexp_full_match(coalesce(entry.value, 'null')::VARCHAR, 'null|-?[0-9].*'))
           OVER (PARTITION BY file_id) AS readable
FROM variables
LEFT JOIN unnest(map_entries(try_cast(shares AS MAP(VARCHAR, JSON)))) WITH ORDINALITY AS c (entry, position) ON true
