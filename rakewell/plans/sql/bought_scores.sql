-- Each answered response of a scored member, once per model.
SELECT wave_id, q1_support_binary AS y, model_name, score
FROM (FROM responses JOIN {{valid_member_scores}} USING (person_id) WHERE q1_support_binary IN (0, 1))
UNPIVOT (score FOR model_name IN (score_a, score_b, ensemble))
