-- Expansion-weighted poverty rate per survey domain, names from the domain lookup.
SELECT h.Depto, d.Dominio, d.area, CAST(h.n AS BIGINT) AS n_households, h.w AS weighted_households,
       CASE WHEN h.w <> 0 THEN h.poor / h.w END AS poverty_rate
FROM (SELECT Depto, count(*) AS n, sum(Fex_c) AS w,
             sum(CASE WHEN Pobre = 1 THEN Fex_c ELSE 0.0 END) AS poor
      FROM train_households GROUP BY Depto) h
LEFT JOIN survey_domains d USING (Depto)
