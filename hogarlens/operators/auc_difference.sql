-- Difference of two models' ROC areas with its 95% interval; every household is compared with all of the other class.
WITH s AS (
  SELECT id, model, Pobre, CAST(score AS DOUBLE) AS score FROM ({attached}) sa WHERE score IS NOT NULL
), p AS (
  SELECT a.model AS model_a, b.model AS model_b, a.id, a.Pobre, a.score AS score_a, b.score AS score_b
  FROM s a JOIN s b ON a.id = b.id AND a.model < b.model
), sizes AS (
  SELECT model_a, model_b, CAST(count(CASE WHEN Pobre = 1 THEN 1 END) AS BIGINT) AS n_pos,
         CAST(count(CASE WHEN Pobre = 0 THEN 1 END) AS BIGINT) AS n_neg
  FROM p GROUP BY model_a, model_b
), placed AS (
  SELECT x.model_a, x.model_b, x.id, x.Pobre,
         avg(CASE WHEN x.score_a = y.score_a THEN 0.5 WHEN (x.score_a > y.score_a) = (x.Pobre = 1) THEN 1.0 ELSE 0.0 END) AS a,
         avg(CASE WHEN x.score_b = y.score_b THEN 0.5 WHEN (x.score_b > y.score_b) = (x.Pobre = 1) THEN 1.0 ELSE 0.0 END) AS b
  FROM p x JOIN p y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.Pobre <> y.Pobre
  GROUP BY x.model_a, x.model_b, x.id, x.Pobre
), areas AS (
  SELECT model_a, model_b, avg(CASE WHEN Pobre = 1 THEN a END) AS auc_a, avg(CASE WHEN Pobre = 1 THEN b END) AS auc_b,
         sqrt(var_samp(CASE WHEN Pobre = 1 THEN a - b END) / count(CASE WHEN Pobre = 1 THEN 1 END)
              + var_samp(CASE WHEN Pobre = 0 THEN a - b END) / count(CASE WHEN Pobre = 0 THEN 1 END)) AS std_error
  FROM placed GROUP BY model_a, model_b
)
SELECT model_a, model_b, n_pos, n_neg, auc_a, auc_b, auc_a - auc_b AS difference, std_error,
       auc_a - auc_b - 1.959964 * std_error AS lower, auc_a - auc_b + 1.959964 * std_error AS upper
FROM sizes LEFT JOIN areas USING (model_a, model_b)
