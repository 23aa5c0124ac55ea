-- Mean predicted probability per model and period beside the observed outcome rate.
WITH p AS (SELECT DISTINCT * FROM fold_predictions)
SELECT model, period, count(*) AS n, avg(y_prob) AS mean_prob, avg(y_true) AS pos_rate, max(y_true) AS any_pos
FROM p GROUP BY model, period
