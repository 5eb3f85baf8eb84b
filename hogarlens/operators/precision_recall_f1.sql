-- Precision, recall and F1 of the not-poor class (event), per model.
WITH c AS ({cells}), pr AS (
  SELECT model,
         CASE WHEN p0a0 + p0a1 > 0 THEN CAST(p0a0 AS DOUBLE) / (p0a0 + p0a1) END AS precision,
         CASE WHEN p0a0 + p1a0 > 0 THEN CAST(p0a0 AS DOUBLE) / (p0a0 + p1a0) END AS recall
  FROM c
)
SELECT model, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
