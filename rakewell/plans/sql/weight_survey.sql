SELECT wave_id, respondent_id, weight FROM {{weighted_interviews}}
