-- Per model and cutoff: the households scoring above it, their weight, and how much of it is poor.
WITH s AS (
  SELECT sa.model, CAST(sa.score AS DOUBLE) AS score, sa.Pobre, h.Fex_c AS w
  FROM ({attached}) sa JOIN train_households h USING (id) WHERE sa.score IS NOT NULL
), cutoffs AS (SELECT DISTINCT model, score AS cutoff FROM s), totals AS (
  SELECT model, sum(w) AS total, sum(CASE WHEN Pobre = 1 THEN w ELSE 0 END) AS poor FROM s GROUP BY model
), reached AS (
  SELECT c.model, c.cutoff, CAST(count(s.score) AS BIGINT) AS n, coalesce(sum(s.w), 0) AS w,
         coalesce(sum(CASE WHEN s.Pobre = 1 THEN s.w ELSE 0 END), 0) AS poor
  FROM cutoffs c LEFT JOIN s ON s.model = c.model AND s.score > c.cutoff GROUP BY c.model, c.cutoff
)
SELECT r.model, r.cutoff, r.n AS n_reached, CASE WHEN t.total <> 0 THEN r.w / t.total END AS reached_share,
       CASE WHEN t.poor <> 0 THEN r.poor / t.poor END AS coverage, CASE WHEN r.w <> 0 THEN (r.w - r.poor) / r.w END AS leakage
FROM reached r JOIN totals t USING (model)
