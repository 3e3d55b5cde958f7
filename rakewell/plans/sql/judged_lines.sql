-- Each distinct delivery line with its unquoted fields f and its outcome.
WITH split AS (
    SELECT *, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){12}') AS well_formed,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM (SELECT DISTINCT * FROM delivery_lines)
)
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN NOT well_formed THEN 'shape'
            WHEN f[1] IS NULL THEN 'id'
            WHEN list_contains([regexp_full_match(f[i], 'NaN|-?\d{1,9}(\.0)?') FOR i IN [8, 10, 11]], false)
              OR NOT regexp_full_match(f[12], 'NaN|[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') THEN 'number'
            ELSE 'accepted' END AS outcome
FROM split
