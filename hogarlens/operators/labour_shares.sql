-- Working-age, employed and contributing members and their shares.
SELECT id, working_age, employed, contributors,
       CAST(employed AS DOUBLE) / working_age AS employed_share,
       least(CAST(contributors AS DOUBLE) / working_age, 1.0) AS contributor_share
FROM (
  SELECT id, CAST(count(*) AS BIGINT) AS working_age,
         CAST(count(CASE WHEN Oc = 1 THEN 1 END) AS BIGINT) AS employed,
         CAST(count(CASE WHEN P6920 IN (1, 3) THEN 1 END) AS BIGINT) AS contributors
  FROM (SELECT DISTINCT * FROM train_persons) p
  WHERE Pet = 1
  GROUP BY id
) t
