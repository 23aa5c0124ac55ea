-- Metrics of each model on each fold, pooled over segments; ranking metrics need both classes.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), c AS (
  SELECT model, fold, y_prob, sum(y_true) AS pos, count(*) - sum(y_true) AS neg FROM p GROUP BY model, fold, y_prob
), r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model, fold) AS np, sum(neg) OVER (PARTITION BY model, fold) AS nn
  FROM c WINDOW w AS (PARTITION BY model, fold ORDER BY y_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT model, fold, any_value(np) AS np, any_value(nn) AS nn,
         sum(pos * tp / (tp + fp)) / any_value(np) AS ap,
         sum(pos * (nn - fp + 0.5 * neg)) / (any_value(np) * any_value(nn)) AS auc
  FROM r GROUP BY model, fold
), s AS (
  SELECT model, fold, count(*) AS n, avg((y_prob - y_true) ^ 2) AS brier,
         avg(-(y_true * ln(least(greatest(y_prob, 1e-9), 1 - 1e-9)) +
               (1 - y_true) * ln(1 - least(greatest(y_prob, 1e-9), 1 - 1e-9)))) AS ll
  FROM p GROUP BY model, fold
)
SELECT s.model, s.fold, n, brier,
       CASE WHEN np > 0 AND nn > 0 THEN ll END AS log_loss,
       CASE WHEN np > 0 AND nn > 0 THEN auc END AS roc_auc,
       CASE WHEN np > 0 AND nn > 0 THEN ap END AS average_precision
FROM s JOIN m USING (model, fold)
