-- Highest education code among members aged 10 or more, per household.
SELECT id, CAST(max(P6210) AS INTEGER) AS max_education
FROM (SELECT DISTINCT * FROM train_persons) p
WHERE P6040 >= 10
GROUP BY id
