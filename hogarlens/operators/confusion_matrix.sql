-- Predicted against actual counts per model, all four cells.
WITH c AS ({cells})
SELECT model, 0 AS predicted, 0 AS actual, CAST(p0a0 AS BIGINT) AS n FROM c
UNION ALL SELECT model, 0, 1, CAST(p0a1 AS BIGINT) FROM c
UNION ALL SELECT model, 1, 0, CAST(p1a0 AS BIGINT) FROM c
UNION ALL SELECT model, 1, 1, CAST(p1a1 AS BIGINT) FROM c
