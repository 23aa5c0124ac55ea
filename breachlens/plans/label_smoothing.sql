-- Probabilities shrunk toward the segment's base rate over its distinct earlier periods.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), u AS (SELECT segment, period, max(y_true) AS y FROM p GROUP BY segment, period),
b AS (
  SELECT segment, period,
         avg(y) OVER (PARTITION BY segment ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base
  FROM u
)
SELECT prediction_id, base, 0.95 * y_prob + 0.05 * base AS smoothed
FROM p JOIN b USING (segment, period) WHERE base IS NOT NULL
