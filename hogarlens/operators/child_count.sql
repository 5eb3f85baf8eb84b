-- Members aged 13 or less per household.
SELECT id, CAST(count(*) AS BIGINT) AS n_children
FROM (SELECT DISTINCT * FROM train_persons) p
WHERE P6040 <= 13
GROUP BY id
