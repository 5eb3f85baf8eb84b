-- One strict-cutoff prediction per household from the accuracy-tuned outside model.
SELECT DISTINCT id, CAST(score > 0.5 AS INTEGER) AS pobre
FROM model_scores WHERE model = 'enet_acc' AND score IS NOT NULL
