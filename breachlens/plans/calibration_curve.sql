-- Reliability curve per model in min(5, positives) equal-width bins; edges go to the lower bin.
WITH p AS (SELECT DISTINCT * FROM fold_predictions), k AS (
  SELECT model, least(sum(y_true), 5) AS k FROM p GROUP BY model HAVING sum(y_true) >= 2
)
SELECT model, CAST(least(greatest(ceil(y_prob * k) - 1, 0), k - 1) AS INTEGER) AS bin, count(*) AS n,
       avg(y_true) AS frac_pos, avg(y_prob) AS mean_prob
FROM p JOIN k USING (model) GROUP BY ALL
