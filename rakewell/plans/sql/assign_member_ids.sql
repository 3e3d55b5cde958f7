SELECT person_id, row_number() OVER (ORDER BY area_id NULLS LAST, person_id) - 1 AS ordinal,
       printf('R%04d', ordinal) AS respondent_id
FROM panel_members
