-- Sorted distinct codes of the categorical features with 1-based positions.
WITH f AS {features}, long AS (
  SELECT 'max_education' AS variable, max_education AS level FROM f
  UNION ALL SELECT 'tenure', tenure FROM f
), d AS (
  SELECT DISTINCT variable, CAST(level AS INTEGER) AS level FROM long WHERE level IS NOT NULL
)
SELECT variable, level, CAST(row_number() OVER (PARTITION BY variable ORDER BY level) AS INTEGER) AS position
FROM d
