-- Labelled features with display labels of education and tenure codes.
SELECT f.*,
       CASE max_education WHEN 1 THEN '0. Ninguno' WHEN 2 THEN '1. Preescolar' WHEN 3 THEN '2. Primaria'
            WHEN 4 THEN '3. Secundaria' WHEN 5 THEN '4. Media' WHEN 6 THEN '5. Superior'
            WHEN 9 THEN '2. Primaria' END AS education_label,
       CASE tenure WHEN 1 THEN '1. Propia, pagada' WHEN 2 THEN '2. Propia, la están pagando'
            WHEN 3 THEN '3. En arriendo' WHEN 4 THEN '4. En usufructo' WHEN 5 THEN '5. Ocupante'
            WHEN 6 THEN '6. Otra' END AS tenure_label
FROM {features} f
