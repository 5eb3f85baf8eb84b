-- Positions of train and test codes in the level lists learned on train.
WITH lv AS ({levels}), b AS (
  SELECT 'train' AS split, id, max_education, tenure FROM ({train}) tr
  UNION ALL SELECT 'test', id, max_education, tenure FROM ({test}) te
)
SELECT b.split, b.id, e.position AS education_pos, t.position AS tenure_pos
FROM b
LEFT JOIN lv e ON e.variable = 'max_education' AND e.level = b.max_education
LEFT JOIN lv t ON t.variable = 'tenure' AND t.level = b.tenure
