-- Brier score of each model within each segment.
WITH p AS (SELECT DISTINCT * FROM fold_predictions)
SELECT segment, model, count(*) AS n, avg((y_prob - y_true) ^ 2) AS brier, CAST(sum(y_true) AS BIGINT) AS n_pos
FROM p GROUP BY segment, model
