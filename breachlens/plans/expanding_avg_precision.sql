-- Average precision per model over its predictions up to each distinct period.
WITH p AS (SELECT DISTINCT * FROM fold_predictions),
cuts AS (SELECT DISTINCT period AS cut FROM p),
c AS (
  SELECT model, cut, y_prob, sum(y_true) AS pos, count(*) - sum(y_true) AS neg
  FROM p JOIN cuts ON p.period <= cuts.cut GROUP BY model, cut, y_prob
), r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, cut) AS np
  FROM c WINDOW w AS (PARTITION BY model, cut ORDER BY y_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model, CAST(cut AS INTEGER) AS period, CAST(sum(pos + neg) AS BIGINT) AS n_rows,
       CASE WHEN any_value(np) > 0 THEN sum(pos * tp / (tp + fp)) / any_value(np) END AS ap
FROM r GROUP BY model, cut
