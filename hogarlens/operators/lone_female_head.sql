-- Lone-female-head flag per head row, reading the roster in position order.
WITH p AS (SELECT DISTINCT * FROM train_persons), cum AS (
  SELECT id, Orden, P6020, P6050,
         CASE WHEN count(P6050) OVER w = count(*) OVER w
              THEN sum(CASE WHEN P6050 = 2 THEN 1 ELSE 0 END) OVER w END AS spouses,
         sum(Orden) OVER w AS position_sum
  FROM p
  WINDOW w AS (PARTITION BY id ORDER BY Orden ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, Orden, CAST((P6020 = 2 AND spouses = 0 AND position_sum > 1) AS INTEGER) AS lone_female_head
FROM cum WHERE P6050 = 1
