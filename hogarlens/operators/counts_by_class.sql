-- Household counts per display level and poverty label.
WITH r AS ({recoded}), long AS (
  SELECT 'education' AS feature, education_label AS level, Pobre FROM r
  UNION ALL SELECT 'tenure', tenure_label, Pobre FROM r
)
SELECT feature, level, Pobre, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY feature, level, Pobre
