-- The members whose bought scores are both probabilities, with the mean of the two.
SELECT *, (score_a + score_b) / 2 AS ensemble
FROM member_scores
WHERE score_a BETWEEN 0 AND 1 AND score_b BETWEEN 0 AND 1 AND NOT isnan(score_a + score_b)
