WITH gaps AS (
    SELECT wave_id, region, count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high,
           sum(w * y) FILTER (low) / sum(w) FILTER (low) AS support_low,
           sum(w * y) FILTER (high) / sum(w) FILTER (high) AS support_high,
           support_low - support_high AS gap
    FROM (SELECT *, income = 'Under $40k' AS low, income = 'Over $80k' AS high FROM {{supplier_weighted}})
    WHERE y IS NOT NULL AND region IS NOT NULL
    GROUP BY wave_id, region
    HAVING n_low >= 10 AND n_high >= 10
)
SELECT *, (rank() OVER (PARTITION BY wave_id ORDER BY round(gap, 9) DESC))::INT AS gap_rank FROM gaps
