-- The responses with a usable design weight w, and their valid answer y.
SELECT *, base_weight AS w, if(q1_support_binary IN (0, 1), q1_support_binary, NULL) AS y
FROM responses
WHERE isfinite(base_weight) AND base_weight > 0
