-- Distinct levels and the four most frequent levels of the categorical features.
WITH f AS {features}, long AS (
  SELECT 'max_education' AS variable, max_education AS level FROM f
  UNION ALL SELECT 'tenure', tenure FROM f
), counts AS (
  SELECT variable, CAST(level AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS n
  FROM long WHERE level IS NOT NULL GROUP BY variable, level
), ranked AS (
  SELECT variable, CAST(row_number() OVER (PARTITION BY variable ORDER BY n DESC, level) AS INTEGER) AS rank,
         level, n, CAST(count(*) OVER (PARTITION BY variable) AS BIGINT) AS n_unique
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 4
