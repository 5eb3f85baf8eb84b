-- Four confusion cells per model at cutoff 0.5 (non-null scores).
-- Placeholder {attached}: the scores_attach query.
SELECT model,
       count(CASE WHEN NOT score > 0.5 AND Pobre = 0 THEN 1 END) AS p0a0,
       count(CASE WHEN NOT score > 0.5 AND Pobre = 1 THEN 1 END) AS p0a1,
       count(CASE WHEN score > 0.5 AND Pobre = 0 THEN 1 END) AS p1a0,
       count(CASE WHEN score > 0.5 AND Pobre = 1 THEN 1 END) AS p1a1
FROM ({attached}) sa WHERE score IS NOT NULL GROUP BY model
