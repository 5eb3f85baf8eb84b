-- Recall of the not-poor class (event) and of the poor class, per model.
WITH c AS ({cells})
SELECT model,
       CASE WHEN p0a0 + p1a0 > 0 THEN CAST(p0a0 AS DOUBLE) / (p0a0 + p1a0) END AS sensitivity,
       CASE WHEN p1a1 + p0a1 > 0 THEN CAST(p1a1 AS DOUBLE) / (p1a1 + p0a1) END AS specificity
FROM c
