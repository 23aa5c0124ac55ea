-- Brier score and skill of each model, of the ensemble and of the base rate, with weights and rates of earlier periods.
WITH p AS (
  SELECT DISTINCT * FROM fold_predictions
), periods AS (
  SELECT DISTINCT period AS t FROM p
), ranked AS (
  SELECT model, t, y_true, sum(y_true) OVER w AS tp, count(*) OVER w AS seen,
         sum(y_true) OVER (PARTITION BY model, t) AS pos, count(*) OVER (PARTITION BY model, t) AS n
  FROM p JOIN periods ON period < t WINDOW w AS (PARTITION BY model, t ORDER BY y_prob DESC RANGE UNBOUNDED PRECEDING)
), ap AS (
  SELECT model, t AS period, CASE WHEN min(pos) > 0 AND min(pos) < min(n) THEN sum(y_true * tp / seen) / min(pos) ELSE 0.5 END AS ap
  FROM ranked GROUP BY model, t
), units AS (
  SELECT segment, period, max(y_true) AS y FROM p GROUP BY ALL
), rates AS (
  SELECT t, (SELECT avg(y) FROM units WHERE period < t) AS rate FROM periods
), cases AS (
  SELECT model, segment, period, y, avg(y_prob) AS p, any_value(exp(coalesce(ap, 0.5) / 2)) AS w
  FROM p JOIN units USING (segment, period) LEFT JOIN ap USING (model, period)
  WHERE period > (SELECT min(t) FROM periods) GROUP BY ALL
), f AS (
  SELECT model AS forecaster, y, p FROM cases
  UNION ALL SELECT 'ensemble', any_value(y), sum(w * p) / sum(w) FROM cases GROUP BY segment, period
  UNION ALL SELECT 'base_rate', y, rate FROM units JOIN rates ON t = period WHERE rate IS NOT NULL
), s AS (
  SELECT forecaster, count(*) AS n, avg((p - y) ** 2) AS brier FROM f GROUP BY forecaster
)
SELECT forecaster, n, brier, 1 - brier / nullif((SELECT brier FROM s WHERE forecaster = 'base_rate'), 0) AS skill FROM s
