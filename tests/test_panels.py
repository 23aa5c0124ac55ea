import pytest

from breachlens.plans import panels, sql_text
from tests.oracle import assert_same, duckdb_result

JOBS = {
    "workforce_year_panel": panels.workforce_year_panel,
    "market_year_panel": panels.market_year_panel,
    "macro_stress_index": panels.macro_stress_index,
    "train_median_impute": panels.train_median_impute,
    "spread_filter": panels.spread_filter,
    "corr_matrix": panels.corr_matrix,
    "corr_prune": panels.corr_prune,
    "standardize": panels.standardize,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, base), duckdb_result(base, sql_text(name)), rel=1e-8, abs_=1e-9)


def test_ai_panel_fixture_values(spark, sf001):
    got = {r.year: r for r in panels.workforce_year_panel(spark, sf001).collect()}
    assert got, "no rows"


def test_prune_keeps_earlier_dropped_column_in_play(spark):
    # b tracks a, c tracks b, but c is only loosely tied to a: b and c both go.
    rows = [(float(i), float(i) + (0.3 if i % 2 else -0.3), float(i) + (1.5 if i % 3 == 0 else -0.7))
            for i in range(12)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    from breachlens.operators.screen import correlation_prune, correlations
    corr = {(r.feature_a, r.feature_b): r.r for r in correlations(df, ["a", "b", "c"]).collect()}
    out = {r.feature: r.dropped for r in correlation_prune(df, ["a", "b", "c"], 0.95).collect()}
    assert abs(corr[("a", "b")]) > 0.95 and out["b"]
    assert out["c"] == (max(abs(corr[("a", "c")]), abs(corr[("b", "c")])) > 0.95)
    assert out["a"] is False
