-- Strict-cutoff 0/1 predictions per distinct (id, model) score row.
SELECT id, model, CAST(score > 0.5 AS INTEGER) AS pobre
FROM (SELECT DISTINCT id, model, score FROM model_scores) s
