-- Positive and negative segment-periods and their rates.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), u AS (SELECT segment, period, max(y_true) AS y_true FROM p GROUP BY segment, period)
SELECT y_true, count(*) AS n, count(*) / sum(count(*)) OVER () AS rate FROM u GROUP BY y_true
