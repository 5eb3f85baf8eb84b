-- Numeric features of complete distinct labelled rows centred and scaled by sample sd.
WITH f AS {features}, d AS (
  SELECT DISTINCT * FROM f
  WHERE max_education IS NOT NULL AND crowding IS NOT NULL AND NOT isnan(crowding)
    AND contributor_share IS NOT NULL AND NOT isnan(contributor_share) AND n_children IS NOT NULL
    AND lone_female_head IS NOT NULL AND tenure IS NOT NULL
), s AS (
  SELECT avg(crowding) AS m1, stddev_samp(crowding) AS s1,
         avg(contributor_share) AS m2, stddev_samp(contributor_share) AS s2,
         avg(CAST(n_children AS DOUBLE)) AS m3, stddev_samp(CAST(n_children AS DOUBLE)) AS s3,
         avg(CAST(lone_female_head AS DOUBLE)) AS m4, stddev_samp(CAST(lone_female_head AS DOUBLE)) AS s4
  FROM d
)
SELECT id, lone_female_head,
       CASE WHEN s1 > 0 THEN (crowding - m1) / s1 END AS z_crowding,
       CASE WHEN s2 > 0 THEN (contributor_share - m2) / s2 END AS z_contributor_share,
       CASE WHEN s3 > 0 THEN (n_children - m3) / s3 END AS z_n_children,
       CASE WHEN s4 > 0 THEN (lone_female_head - m4) / s4 END AS z_lone_female_head
FROM d CROSS JOIN s
