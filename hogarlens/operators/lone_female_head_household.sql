-- Lone-female-head flag per head row over the whole roster, order ignored.
WITH p AS (SELECT DISTINCT * FROM train_persons), hh AS (
  SELECT id, count(*) AS members, count(CASE WHEN P6050 = 2 THEN 1 END) AS spouses
  FROM p GROUP BY id
)
SELECT p.id, p.Orden,
       CASE WHEN p.P6020 = 2 AND hh.spouses = 0 AND hh.members > 1 THEN 1 ELSE 0 END AS lone_female_head
FROM p JOIN hh USING (id)
WHERE p.P6050 = 1
