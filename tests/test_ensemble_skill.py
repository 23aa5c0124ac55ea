"""Forecasts of a period may only rest on earlier periods."""

import random

import pytest

from breachlens.plans import predictions, sql_text
from tests.oracle import assert_same, duckdb_result

SCHEMA = "prediction_id long, segment string, period int, model string, fold int, y_true int, y_prob double"


def _rows():
    """Predictions made up for the test; model ``new`` starts late."""
    rng = random.Random(6)
    rows = [(s, p, m, y) for s in "abc" for p in range(2015, 2021) for y in [int(rng.random() < 0.4)] for m in ("good", "bad", "new")
            if m != "new" or p > 2017]
    return [(i, s, p, m, 1, y, round((y * 0.4 if m == "good" else 0) + rng.random() * 0.6, 2)) for i, (s, p, m, y) in enumerate(rows)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(predictions.ensemble_skill(spark, base), duckdb_result(base, sql_text("ensemble_skill")))


def test_later_outcomes_change_no_earlier_forecast(spark):
    rows = _rows()
    changed = [(*r[:5], 1 - r[5], r[6] / 2) if r[2] >= 2018 else r for r in rows]
    forecasts = lambda some: {(r.forecaster, r.segment, r.period): r.p for r in
                              predictions.forecasts_as_of(spark.createDataFrame(some, SCHEMA)).collect()}
    a, b = forecasts(rows), forecasts(changed)
    own = {"ensemble", "base_rate"}
    assert {k: v for k, v in a.items() if k[2] < 2018} == {k: v for k, v in b.items() if k[2] < 2018}
    assert all(a[k] == b[k] for k in a if k[0] == "base_rate" and k[2] == 2018)
    assert {k[0] for k in a} == {"good", "bad", "new"} | own and min(k[2] for k in a) == 2016
    w = lambda some: {(r.model, r.period): r.w for r in predictions.weights_as_of(spark.createDataFrame(some, SCHEMA)).collect()}
    before, after = w(rows), w(changed)
    assert all(before[k] == after[k] for k in before if k[1] <= 2018) and before != after


def test_skill_is_unknown_beside_a_perfect_base_rate(spark):
    rows = [(i, "a", 2015 + i, "m", 1, 0, 0.5) for i in range(3)]
    got = {r.forecaster: r for r in predictions.skill(predictions.forecasts_as_of(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got["base_rate"].brier == 0 and got["m"].skill is None and got["ensemble"].n == 2
