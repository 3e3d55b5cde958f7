SELECT person_id,
       least(greatest(0.04e0
           * CASE age WHEN '18-34' THEN 3.5 WHEN '35-49' THEN 1.8 WHEN '65+' THEN 0.5 ELSE 1 END
           * CASE educ WHEN 'No college' THEN 0.6 WHEN 'Bachelor+' THEN 2.0 ELSE 1 END
           * CASE income WHEN 'Under $40k' THEN 0.5 WHEN 'Over $80k' THEN 2.2 ELSE 1 END, 0.001), 0.99) AS sel_prob
FROM panel_members
