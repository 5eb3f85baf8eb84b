-- Count, mean, sample sd and linear-interpolation quartiles of numeric features.
-- Placeholder {features}: a parenthesised feature query.
WITH f AS {features}, long AS (
  SELECT 'crowding' AS variable, CAST(crowding AS DOUBLE) AS x FROM f
  UNION ALL SELECT 'contributor_share', CAST(contributor_share AS DOUBLE) FROM f
  UNION ALL SELECT 'n_children', CAST(n_children AS DOUBLE) FROM f
  UNION ALL SELECT 'lone_female_head', CAST(lone_female_head AS DOUBLE) FROM f
)
SELECT variable, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       quantile_cont(x, 0.0) AS p0, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 1.0) AS p100
FROM long GROUP BY variable
