-- Outside scores joined to labelled households by key, one row per (id, model).
WITH s AS (SELECT DISTINCT id, model, score FROM model_scores)
SELECT s.id, s.model, CAST(h.Pobre AS INTEGER) AS Pobre, s.score
FROM s JOIN train_households h USING (id)
