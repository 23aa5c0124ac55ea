"""The panel of sectors, saved models, and features that know nothing of their own year."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from breachlens.plans import features, forecast, incidents

CANONICAL = ("year int, entity string, sector string, method_category string, records_affected double, is_crypto boolean, "
             "source_id string")


def _incidents(changed_from=9999):
    """Incidents made up for the test; those of ``changed_from`` and later differ by it."""
    rng = random.Random(8)
    rows = [(2008 + rng.randrange(12), f"e{i}", rng.choice(["retail", "legal", "energy"]), rng.choice(["hacking", "phishing", "other"]),
             rng.choice([None, 10.0, 5e6]), rng.random() < 0.4, "CE") for i in range(700)]
    return [r if r[0] < changed_from else (r[0], "same", r[2], "malware", 7e9, not r[5], "WA") for r in rows]


def _yearly(spark, rows):
    df = spark.createDataFrame(rows, CANONICAL).withColumn("segment", F.col("sector"))
    return features.with_series_features(features.yearly_aggregates(df))


def test_features_and_labels_know_earlier_years_only(spark):
    tables = []
    for changed_from in (9999, 2015):
        matrix, same, earlier = forecast.feature_sets(_yearly(spark, _incidents(changed_from)))
        tables.append({(r.segment, r.year): r for r in matrix.select("segment", "year", "label", *earlier, *same).collect()})
    plain, changed = tables
    assert len(plain) == 3 * 11  # a segment's first year has no label
    for key, row in plain.items():
        known = [*earlier, "label"] if key[1] < 2015 else earlier
        if key[1] <= 2015:
            assert [row[c] for c in known] == [changed[key][c] for c in known]
    assert any(plain["retail", 2015][c] != changed["retail", 2015][c] for c in same)
    assert plain["retail", 2015]["total_breaches_before"] == sum(r[0] == 2014 and r[2] == "retail" for r in _incidents())


def test_comparison_of_feature_sets(spark):
    yearly = _yearly(spark, _incidents()).select("segment", "year", *features.TARGET_COLUMNS, "unique_entities", "mean_records")
    got = forecast.compare_features(yearly, ["logistic"]).collect()
    assert [r.model for r in got] == ["logistic"] and 0 < got[0].brier_earlier < 1 and 0 < got[0].brier_same_year < 1


def test_reloaded_models_score_as_the_saved_ones(spark, tmp_path):
    matrix = features.with_label(_yearly(spark, _incidents())).select(
        "segment", "year", "label", "unique_entities", "log_records_total", "total_breaches_lag1", F.lit(None).cast("double").alias("never_known"))
    columns = ["unique_entities", "log_records_total", "total_breaches_lag1", "never_known"]
    train = forecast.with_next_label(matrix).where("label is not null")
    before = {(r.segment, r.year): r.label for r in matrix.collect()}
    assert {(r.segment, r.year): r.label for r in train.collect()} == {
        (s, y): before[s, y + 1] for s, y in before if (s, y + 1) in before}
    fitted = forecast.fit_models(train, columns, str(tmp_path), ["logistic"])["logistic"]
    latest = features.latest_rows(matrix)
    assert {(r.segment, r.year) for r in latest.collect()} == {(s, 2019) for s in ("retail", "legal", "energy")}
    again = {r.segment: (r.period, r.y_prob) for r in forecast.score_rows(latest.drop("label"), str(tmp_path), ["logistic"]).collect()}
    numeric = latest.select("segment", *[F.col(c).cast("double") for c in columns])
    assert again == {r.segment: (2020, r.p) for r in fitted.transform(numeric).select(
        "segment", vector_to_array("probability")[1].alias("p")).collect()}
    with pytest.raises(ValueError, match="one class"):
        forecast.fit_models(train.where("label = 1"), columns, str(tmp_path / "none"), ["logistic"])


def test_each_sector_has_its_own_threshold(spark, sf0001):
    rows = incidents.canonical_table(spark, sf0001).toPandas()
    rows["records_affected"] = rows.records_affected.fillna(0)
    yearly = rows.groupby(["sector", "year"]).agg(share=("is_crypto", "mean"), total=("records_affected", "sum"))
    by_sector = yearly.groupby("sector")
    share = (yearly.share > by_sector.share.transform("median")).astype(int).to_dict()
    impact = (yearly.total >= by_sector.total.transform(lambda t: t.quantile(0.75)) * (1 - 1e-12)).astype(int).to_dict()
    for target, expected in ((features.high_share, share), (features.high_impact, impact)):
        got = features.segment_feature_matrix(spark, sf0001, target).select("segment", "year", "label").collect()
        assert {(r.segment, r.year): r.label for r in got} == expected and len(got) == len(expected)


def test_high_impact_years_and_records_by_flag(spark, sf0001):
    rows = incidents.canonical_table(spark, sf0001).toPandas()
    total = rows.groupby("year").records_affected.sum()
    got = features.high_impact_years(spark, sf0001).collect()
    assert {r.year: r.total_records for r in got} == pytest.approx(total.to_dict())
    assert got[0].threshold == pytest.approx(total.quantile(0.75))
    assert {r.year for r in got if r.high_impact} == set(total[total >= total.quantile(0.75) * (1 - 1e-12)].index)
    for r in incidents.records_by_flag(spark, sf0001).collect():
        values = rows[rows.is_crypto == r.is_crypto].records_affected.dropna().sort_values()
        assert (r.n_known, r.lowest, r.highest) == (len(values), values.min(), values.max())
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert values.quantile(q, "lower") <= value <= values.quantile(q, "higher") or abs((values <= value).mean() - q) < 0.01
