-- All four confusion cells per model at probability 0.5.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), cells AS (
  SELECT DISTINCT model, t.y_true, t.predicted FROM p, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(y_true, predicted)
)
SELECT c.model, c.y_true, c.predicted,
       count(p.prediction_id) AS n
FROM cells c LEFT JOIN p ON p.model = c.model AND p.y_true = c.y_true
                          AND CASE WHEN p.y_prob >= 0.5 THEN 1 ELSE 0 END = c.predicted
GROUP BY c.model, c.y_true, c.predicted
