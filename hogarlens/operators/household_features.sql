-- Household features by the literal definitions: running roster window for the
-- lone-female-head flag, exact de-duplication of roster rows.
-- Placeholders: {households} (with id, Nper, P5010, P5090), {persons}, {label_select}.
WITH p AS (
  SELECT DISTINCT id, Orden, P6020, P6040, P6050, P6210, P6920, Pet, Oc FROM {persons}
), agg AS (
  SELECT id,
         max(CASE WHEN P6040 >= 10 THEN P6210 END) AS max_education,
         count(CASE WHEN Pet = 1 THEN 1 END) AS working_age,
         count(CASE WHEN Pet = 1 AND P6920 IN (1, 3) THEN 1 END) AS contributors,
         count(CASE WHEN P6040 <= 13 THEN 1 END) AS n_children
  FROM p GROUP BY id
), cum AS (
  SELECT id, Orden, P6020, P6050,
         CASE WHEN count(P6050) OVER w = count(*) OVER w
              THEN sum(CASE WHEN P6050 = 2 THEN 1 ELSE 0 END) OVER w END AS spouses,
         sum(Orden) OVER w AS position_sum
  FROM p
  WINDOW w AS (PARTITION BY id ORDER BY Orden ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), heads AS (
  SELECT id, CAST((P6020 = 2 AND spouses = 0 AND position_sum > 1) AS INTEGER) AS lone_female_head
  FROM cum WHERE P6050 = 1
)
SELECT h.id,{label_select}
       CAST(a.max_education AS INTEGER) AS max_education,
       CASE WHEN h.P5010 <> 0 THEN CAST(h.Nper AS DOUBLE) / h.P5010 END AS crowding,
       coalesce(CASE WHEN a.working_age > 0
                     THEN least(CAST(a.contributors AS DOUBLE) / a.working_age, 1.0) END, 0.0)
         AS contributor_share,
       CAST(coalesce(a.n_children, 0) AS BIGINT) AS n_children,
       hd.lone_female_head,
       CAST(h.P5090 AS INTEGER) AS tenure,
       CAST(coalesce(a.n_children, 0) * hd.lone_female_head AS BIGINT) AS children_x_lone_head
FROM {households} h
LEFT JOIN agg a USING (id)
LEFT JOIN heads hd USING (id)
