WITH used AS (
    SELECT wave_id, q3_financial_stress AS x, q1_support_binary AS y,
           x - avg(x) OVER bracket AS x_left, y - avg(y) OVER bracket AS y_left
    FROM responses
    WHERE x BETWEEN 1 AND 5 AND y IN (0, 1) AND income IN ('Under $40k', '$40k–$80k', 'Over $80k')
    WINDOW bracket AS (PARTITION BY wave_id, income)
)
SELECT wave_id, count(*) AS n, nullif(corr(x, y), 'NaN') AS raw_r, nullif(corr(x_left, y_left), 'NaN') AS partial_r
FROM used
GROUP BY wave_id
