WITH rates AS (
    SELECT age, gender, educ, region, income, avg(q1_support_binary) AS rate
    FROM responses WHERE q1_support_binary IN (0, 1) GROUP BY ALL HAVING count(*) >= 10
)
SELECT area_id, sum(p.persons)::BIGINT AS persons, sum(if(rate IS NULL, 0, p.persons))::BIGINT AS covered_persons,
       sum(p.persons * rate) / nullif(covered_persons, 0) AS support
FROM population_cells AS p LEFT JOIN rates USING (age, gender, educ, region, income)
GROUP BY area_id
