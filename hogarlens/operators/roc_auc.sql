-- ROC area per model by the mid-rank (Mann-Whitney) formula.
WITH s AS (SELECT model, score, Pobre FROM ({attached}) sa WHERE score IS NOT NULL), r AS (
  SELECT model, Pobre,
         rank() OVER (PARTITION BY model ORDER BY score)
           + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS midrank
  FROM s
), agg AS (
  SELECT model, count(CASE WHEN Pobre = 1 THEN 1 END) AS n_pos, count(CASE WHEN Pobre = 0 THEN 1 END) AS n_neg,
         sum(CASE WHEN Pobre = 1 THEN midrank ELSE 0 END) AS rank_sum
  FROM r GROUP BY model
)
SELECT model, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS roc_auc
FROM agg
