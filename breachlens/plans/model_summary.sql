-- Pooled metrics per model, rounded to 4 decimals, sorted by Brier score.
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
), s AS (
  SELECT model, avg((y_prob - y_true) ^ 2) AS brier,
         avg(-(y_true * ln(least(greatest(y_prob, 1e-9), 1 - 1e-9)) +
               (1 - y_true) * ln(1 - least(greatest(y_prob, 1e-9), 1 - 1e-9)))) AS log_loss,
         CAST(sum(y_true) AS BIGINT) AS n_pos, CAST(sum(1 - y_true) AS BIGINT) AS n_neg,
         count(DISTINCT fold) AS n_folds
  FROM p GROUP BY model
)
SELECT s.model, round(brier, 4) AS brier, round(log_loss, 4) AS log_loss,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN round(auc, 4) END AS roc_auc,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN round(ap, 4) END AS average_precision,
       n_pos, n_neg, n_folds, NOT (n_pos > 0 AND n_neg > 0) AS one_class
FROM s JOIN m USING (model) ORDER BY brier NULLS LAST, s.model
