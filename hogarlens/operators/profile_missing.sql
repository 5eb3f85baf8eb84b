-- Missing values (null or NaN) and complete share per feature column.
WITH f AS {features}, long AS (
  SELECT 'max_education' AS variable, max_education IS NULL AS miss FROM f
  UNION ALL SELECT 'crowding', crowding IS NULL OR isnan(crowding) FROM f
  UNION ALL SELECT 'contributor_share', contributor_share IS NULL OR isnan(contributor_share) FROM f
  UNION ALL SELECT 'n_children', n_children IS NULL FROM f
  UNION ALL SELECT 'lone_female_head', lone_female_head IS NULL FROM f
  UNION ALL SELECT 'tenure', tenure IS NULL FROM f
)
SELECT variable, CAST(count(CASE WHEN miss THEN 1 END) AS BIGINT) AS n_missing,
       1 - CAST(count(CASE WHEN miss THEN 1 END) AS DOUBLE) / count(*) AS complete_rate
FROM long GROUP BY variable
