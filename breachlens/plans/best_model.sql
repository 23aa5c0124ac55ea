-- Model with the highest pooled average precision among models with both classes; ties to the first name.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), c AS (
  SELECT model, y_prob, sum(y_true) AS pos, count(*) - sum(y_true) AS neg FROM p GROUP BY model, y_prob
), r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model) AS np, sum(neg) OVER (PARTITION BY model) AS nn
  FROM c WINDOW w AS (PARTITION BY model ORDER BY y_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT model, any_value(np) AS np, any_value(nn) AS nn,
         CASE WHEN any_value(np) > 0 THEN sum(pos * tp / (tp + fp)) / any_value(np) END AS ap,
         CASE WHEN any_value(np) > 0 AND any_value(nn) > 0
              THEN sum(pos * (nn - fp + 0.5 * neg)) / (any_value(np) * any_value(nn)) END AS auc
  FROM r GROUP BY model
)
SELECT model, ap FROM m WHERE np > 0 AND nn > 0 ORDER BY ap DESC, model LIMIT 1
