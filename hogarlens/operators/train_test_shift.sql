-- Distance between the labelled and the unlabelled sample per feature, by comparing all values.
-- Placeholders: {train} and {test} (features of the two samples).
WITH tr AS ({train}), te AS ({test}), v AS (
  SELECT 'train' AS part, unnest(['max_education', 'crowding', 'contributor_share', 'n_children', 'lone_female_head', 'tenure']) AS feature,
         unnest([CAST(max_education AS DOUBLE), crowding, contributor_share, n_children, lone_female_head, tenure]) AS x FROM tr
  UNION ALL
  SELECT 'test', unnest(['max_education', 'crowding', 'contributor_share', 'n_children', 'lone_female_head', 'tenure']),
         unnest([CAST(max_education AS DOUBLE), crowding, contributor_share, n_children, lone_female_head, tenure]) FROM te
), n AS (
  SELECT feature, count(x) FILTER (part = 'train') AS n_train, count(x) FILTER (part = 'test') AS n_test,
         avg(CAST(x IS NULL AS INTEGER)) FILTER (part = 'train') AS null_share_train,
         avg(CAST(x IS NULL AS INTEGER)) FILTER (part = 'test') AS null_share_test
  FROM v GROUP BY feature
), points AS (
  SELECT DISTINCT feature, x FROM v WHERE x IS NOT NULL
), compared AS (
  SELECT p.feature, p.x,
         count(*) FILTER (v.part = 'train' AND v.x = p.x) AS a, count(*) FILTER (v.part = 'test' AND v.x = p.x) AS b,
         count(*) FILTER (v.part = 'train') AS up_a, count(*) FILTER (v.part = 'test') AS up_b
  FROM points p JOIN v ON v.feature = p.feature AND v.x <= p.x GROUP BY p.feature, p.x
)
SELECT n.feature, n_train, n_test, null_share_train, null_share_test,
       CASE WHEN n.feature IN ('max_education', 'tenure') THEN sum(abs(a / n_train - b / n_test)) / 2
            ELSE max(abs(up_a / n_train - up_b / n_test)) END AS distance,
       CASE WHEN n.feature IN ('max_education', 'tenure') THEN CAST(coalesce(sum(b) FILTER (a = 0), 0) AS BIGINT) END AS n_unseen
FROM n LEFT JOIN compared c ON c.feature = n.feature
GROUP BY n.feature, n_train, n_test, null_share_train, null_share_test
