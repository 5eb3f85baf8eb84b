-- Class names of the poverty label and their 0/1 inverse.
SELECT id, Pobre,
       CASE Pobre WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS pobre_class,
       CASE WHEN Pobre = 0 THEN 0 WHEN Pobre = 1 THEN 1 END AS pobre_back
FROM train_households
