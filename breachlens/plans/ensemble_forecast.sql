-- Weighted ensemble per segment and period with spread, risk tier and reliability.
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
), w AS (
  SELECT model, CASE WHEN np > 0 AND nn > 0 THEN ap ELSE 0.5 END AS ap FROM m
), wt AS (
  SELECT model, ap, exp(ap / 2) / sum(exp(ap / 2)) OVER () AS weight FROM w
), e0 AS (
  SELECT segment, period, max(y_true) AS y_true, sum(weight * y_prob) / sum(weight) AS yp,
         min(y_prob) AS lo, max(y_prob) AS hi, count(DISTINCT p.model) AS n_models
  FROM p JOIN wt USING (model) GROUP BY segment, period
), e1 AS (
  SELECT segment, period, y_true, round(yp, 4) AS y_prob, round(lo, 4) AS y_prob_lo, round(hi, 4) AS y_prob_hi,
         n_models, round(round(hi, 4) - round(lo, 4), 4) AS ci_width FROM e0
), e AS (
  SELECT *, CASE WHEN y_prob >= 0.8 THEN '[CRITICAL]' WHEN y_prob >= 0.6 THEN '[HIGH]'
                 WHEN y_prob >= 0.4 THEN '[ELEVATED]' ELSE '[LOW]' END AS tier,
         ci_width < 0.40 AS reliable FROM e1
)
SELECT segment, period, y_true, y_prob, y_prob_lo, y_prob_hi, n_models, ci_width, tier, reliable FROM e
