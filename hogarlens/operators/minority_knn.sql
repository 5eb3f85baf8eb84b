-- Exact five nearest minority neighbours by brute force over all minority pairs.
-- Placeholders: {features} (labelled features), {levels} (category levels).
WITH f AS {features}, d AS (
  SELECT DISTINCT * FROM f
  WHERE max_education IS NOT NULL AND crowding IS NOT NULL AND NOT isnan(crowding)
    AND contributor_share IS NOT NULL AND NOT isnan(contributor_share) AND n_children IS NOT NULL
    AND lone_female_head IS NOT NULL AND tenure IS NOT NULL
), lv AS ({levels}), coded AS (
  SELECT d.id, d.lone_female_head AS flag, d.Pobre,
         CAST(e.position AS DOUBLE) AS x1, d.crowding AS x2, d.contributor_share AS x3,
         CAST(d.n_children AS DOUBLE) AS x4, CAST(d.lone_female_head AS DOUBLE) AS x5,
         CAST(t.position AS DOUBLE) AS x6
  FROM d
  JOIN lv e ON e.variable = 'max_education' AND e.level = d.max_education
  JOIN lv t ON t.variable = 'tenure' AND t.level = d.tenure
), sizes AS (
  SELECT Pobre, count(*) AS n FROM coded GROUP BY Pobre
), minority AS (
  SELECT c.* FROM coded c
  WHERE c.Pobre = (SELECT Pobre FROM sizes ORDER BY n, Pobre DESC LIMIT 1)
), pairs AS (
  SELECT a.id, a.flag, b.id AS neighbour_id, b.flag AS neighbour_flag,
         sqrt((a.x1 - b.x1) ^ 2 + (a.x2 - b.x2) ^ 2 + (a.x3 - b.x3) ^ 2 + (a.x4 - b.x4) ^ 2
              + (a.x5 - b.x5) ^ 2 + (a.x6 - b.x6) ^ 2) AS distance
  FROM minority a JOIN minority b ON NOT (a.id = b.id AND a.flag = b.flag)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, flag ORDER BY distance, neighbour_id, neighbour_flag) AS rk
  FROM pairs
)
SELECT id, flag AS lone_female_head, CAST(rk AS INTEGER) AS rank, neighbour_id, neighbour_flag, distance
FROM ranked WHERE rk <= 5
