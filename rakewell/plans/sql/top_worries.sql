WITH counts AS (
    SELECT study_id, q2_worry AS worry, count(*) AS n
    FROM responses JOIN waves USING (wave_id) WHERE q2_worry IS NOT NULL GROUP BY ALL
)
SELECT study_id, (row_number() OVER (study ORDER BY n DESC, worry))::INT AS worry_rank, worry, n,
       n / sum(n) OVER study AS share, n / max(n) OVER study AS relative_to_top
FROM counts
WINDOW study AS (PARTITION BY study_id)
QUALIFY worry_rank <= 8
