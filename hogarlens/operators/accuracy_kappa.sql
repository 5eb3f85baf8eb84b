-- Accuracy and Cohen's kappa per model.
WITH c AS ({cells}), m AS (
  SELECT model, CAST(p0a0 + p0a1 + p1a0 + p1a1 AS DOUBLE) AS n, p0a0, p0a1, p1a0, p1a1 FROM c
), k AS (
  SELECT model, (p0a0 + p1a1) / n AS p0,
         ((p0a0 + p0a1) / n) * ((p0a0 + p1a0) / n) + ((p1a0 + p1a1) / n) * ((p0a1 + p1a1) / n) AS pe
  FROM m
)
SELECT model, p0 AS accuracy, CASE WHEN pe <> 1 THEN (p0 - pe) / (1 - pe) END AS kappa FROM k
