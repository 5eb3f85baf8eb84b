-- Distinct roster rows of both samples with the number of copies of each.
SELECT split, id, Orden, Dominio, P6020, P6040, P6050, P6090, P6210, P6920, Pet, Oc, Fex_c,
       CAST(count(*) AS BIGINT) AS copies
FROM (SELECT 'train' AS split, * FROM train_persons UNION ALL SELECT 'test', * FROM test_persons) t
GROUP BY split, id, Orden, Dominio, P6020, P6040, P6050, P6090, P6210, P6920, Pet, Oc, Fex_c
