-- One clean row per prediction with the high-risk flag (probability 0.5 and above).
WITH p AS (SELECT DISTINCT * FROM fold_predictions)
SELECT prediction_id, segment, period, model, fold, y_true, y_prob, y_prob >= 0.5 AS high_risk FROM p
