import math

import numpy as np
import pytest

from breachlens.plans import predictions
from tests.oracle import assert_same, duckdb_result

JOBS = {
    "consolidated_predictions": predictions.consolidated_predictions,
    "model_summary": predictions.model_summary,
    "fold_metrics": predictions.fold_metrics,
    "segment_brier": predictions.segment_brier,
    "pr_curve": predictions.pr_curve,
    "calibration_curve": predictions.calibration_curve,
    "confusion_matrix": predictions.confusion_matrix,
    "probability_timeline": predictions.probability_timeline,
    "ensemble_weights": predictions.ensemble_weights,
    "ensemble_forecast": predictions.ensemble_forecast,
    "tier_distribution": predictions.tier_distribution,
    "last_n_periods": predictions.last_n_periods,
    "best_model": predictions.best_model,
    "anova_f": predictions.anova_f,
    "class_weights": predictions.class_weights,
    "label_smoothing": predictions.label_smoothing,
    "label_distribution": predictions.label_distribution,
    "expanding_avg_precision": predictions.expanding_avg_precision,
}


def _platt_numpy(p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Brute-force fit: plain Newton with step halving on the full row arrays."""
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

    def loss(a, b):
        z = a * p + b
        return float(np.sum(np.logaddexp(0, z) - (1 - t) * z))

    a, b = 0.0, math.log((n_neg + 1) / (n_pos + 1))
    for _ in range(200):
        z = a * p + b
        q = 1 / (1 + np.exp(z))
        d, h = t - q, q * (1 - q)
        g = np.array([np.sum(d * p), np.sum(d)])
        H = np.array([[np.sum(h * p * p), np.sum(h * p)], [np.sum(h * p), np.sum(h)]]) + 1e-12 * np.eye(2)
        step = -np.linalg.solve(H, g)
        s, base = 1.0, loss(a, b)
        while loss(a + s * step[0], b + s * step[1]) > base and s > 1e-10:
            s /= 2
        a, b = a + s * step[0], b + s * step[1]
        if np.abs(g).max() < 1e-10:
            break
    return a, b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_platt_matches_brute_force_fit(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duckdb_result(base, "SELECT DISTINCT * FROM fold_predictions")
    got = {r.model: r for r in predictions.platt_scaling(spark, base).collect()}
    expected = {}
    for model, g in rows.groupby("model"):
        y = g.y_true.to_numpy().astype(float)
        if 0 < y.sum() < len(y):
            expected[model] = (_platt_numpy(g.y_prob.to_numpy().astype(float), y), len(y))
    assert set(got) == set(expected)
    for model, ((a, b), n) in expected.items():
        assert got[model].n == n
        assert math.isclose(got[model].a, a, rel_tol=1e-5, abs_tol=1e-6), (model, got[model], a)
        assert math.isclose(got[model].b, b, rel_tol=1e-5, abs_tol=1e-6), (model, got[model], b)
