-- One-way ANOVA F of each model's probability between the two true classes.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), g AS (
  SELECT model, y_true, count(*) AS ng, avg(y_prob) AS mg, var_pop(y_prob) * count(*) AS ssw FROM p GROUP BY model, y_true
), t AS (
  SELECT model, sum(ng) AS n, count(*) AS k, sum(ng * mg) / sum(ng) AS mu, sum(ssw) AS ssw FROM g GROUP BY model
)
SELECT t.model, CAST(t.n AS BIGINT) AS n,
       CASE WHEN t.k >= 2 AND t.ssw > 0 THEN (sum(g.ng * (g.mg - t.mu) ^ 2) / (t.k - 1)) / (t.ssw / (t.n - t.k)) END AS f_stat
FROM t JOIN g USING (model) GROUP BY t.model, t.n, t.k, t.ssw, t.mu
