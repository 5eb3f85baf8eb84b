-- Thirty right-closed bins per numeric feature shared by both classes.
WITH f AS {features}, long AS (
  SELECT 'crowding' AS feature, CAST(crowding AS DOUBLE) AS x, Pobre FROM f
  UNION ALL SELECT 'contributor_share', CAST(contributor_share AS DOUBLE), Pobre FROM f
  UNION ALL SELECT 'n_children', CAST(n_children AS DOUBLE), Pobre FROM f
  UNION ALL SELECT 'lone_female_head', CAST(lone_female_head AS DOUBLE), Pobre FROM f
), rng AS (
  SELECT feature, min(x) AS mn, (max(x) - min(x)) / 29 AS w FROM long WHERE x IS NOT NULL GROUP BY feature
), binned AS (
  SELECT l.feature, l.Pobre, r.mn, r.w,
         CASE WHEN r.w = 0 THEN 0 ELSE CAST(ceil((l.x - r.mn) / r.w + 0.5 - 1e-8) AS INTEGER) - 1 END AS bin
  FROM long l JOIN rng r USING (feature) WHERE l.x IS NOT NULL
)
SELECT feature, bin,
       CASE WHEN w = 0 THEN mn ELSE mn + (bin - 0.5) * w END AS lo,
       CASE WHEN w = 0 THEN mn ELSE mn + (bin + 0.5) * w END AS hi,
       Pobre, CAST(count(*) AS BIGINT) AS n
FROM binned GROUP BY feature, bin, lo, hi, Pobre
