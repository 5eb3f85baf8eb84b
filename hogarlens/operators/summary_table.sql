-- N, mean, sample sd, min and max of numeric features.
WITH f AS {features}, long AS (
  SELECT 'crowding' AS variable, CAST(crowding AS DOUBLE) AS x FROM f
  UNION ALL SELECT 'contributor_share', CAST(contributor_share AS DOUBLE) FROM f
  UNION ALL SELECT 'n_children', CAST(n_children AS DOUBLE) FROM f
  UNION ALL SELECT 'lone_female_head', CAST(lone_female_head AS DOUBLE) FROM f
)
SELECT variable, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       min(x) AS min, max(x) AS max
FROM long GROUP BY variable
