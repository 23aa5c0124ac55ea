-- Balanced class weight per model and class present.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), g AS (SELECT model, y_true, count(*) AS n_class FROM p GROUP BY model, y_true)
SELECT model, y_true, n_class, sum(n_class) OVER (PARTITION BY model) / (2 * n_class) AS weight FROM g
