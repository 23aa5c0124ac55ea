"""Canonical incident table, flagged-subset rules and the outside-series table."""

import re

import pytest
from pyspark.sql import functions as F

from breachlens.functions import rules
from breachlens.plans import external, features, incidents


def _canonical(spark, rows):
    schema = ("year int, entity string, sector_raw string, sector string, method_raw string, "
              "method_category string, records_affected double, is_crypto boolean, "
              "source_id string")
    return spark.createDataFrame(rows, schema)


def test_rules_leave_generated_methods_small(spark, capsys):
    text = F.concat(F.lit("text "), F.col("id").cast("string"))
    spark.range(3).select(rules.crypto_flag(text), rules.classify_method(text), rules.classify_sector(text),
                          rules.industry_sector(text)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000  # the JVM never compiles larger methods


def test_health_notice_dates_are_read_once_for_all_filters(spark, tmp_path, capsys):
    dates = ["03/09/2019", "2021-12-31", " 5 March 2020 ", "5 Marchy 2020", "02/30/2020", "1999-01-01", "soon", None]
    rows = [(i, f"Clinic {i}", "1,200", d, "Theft", None) for i, d in enumerate(dates)]
    spark.createDataFrame(rows, "notice_id long, name_of_covered_entity string, individuals_affected string, "
                                "date_of_breach string, type_of_breach string, summary string") \
        .write.parquet(str(tmp_path / "health_notices.parquet"))
    found = incidents.health_rows(spark, str(tmp_path)).where(F.col("year").between(2004, 2026))
    assert sorted((r.row_key, r.year, r.records_affected) for r in found.collect()) == [
        (0, 2019, 1200.0), (1, 2021, 1200.0), (2, 2020, 1200.0)]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count(r"(\d{2})-(\d{2})$)") == 1  # the pattern as a condition


def test_keep_first_prefers_source_order_then_row_key(spark):
    rows = [(2020, "Acme", "s", "retail", "m", "hacking", 1.0, False, "CE", 5, 7, 0),
            (2020, "Acme", "s", "retail", "m", "hacking", 2.0, True, "IIB", 0, 9, 0),
            (2020, "Acme", "s", "retail", "m", "hacking", 3.0, True, "IIB", 0, 3, 0),
            (2020, None, "s", "retail", "m", "hacking", 4.0, False, "WA", 7, 1, 0),
            (2020, None, "s", "retail", "m", "hacking", 5.0, False, "HHS", 1, 1, 0),
            (2021, "Acme", "s", "retail", "m", "hacking", 6.0, False, "CE", 6, 2, 0)]
    schema = ("year int, entity string, sector_raw string, sector string, method_raw string, "
              "method_category string, records_affected double, is_crypto boolean, "
              "source_id string, source_priority int, row_key bigint, row_sub int")
    for parts in (1, 5):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        got = sorted((r.year, r.entity or "", r.records_affected) for r in incidents.dedup_incidents(df).collect())
        # Named repeats merge; incidents with an unknown victim all stay.
        assert got == [(2020, "", 4.0), (2020, "", 5.0), (2020, "Acme", 3.0), (2021, "Acme", 6.0)]


def test_flagged_subset_null_and_zero_rules(spark):
    rows = [(2020, "a", "x", "financial", "x", "hacking", 10.0, True, "CE"),
            (2020, "b", "x", "retail", "x", "malware", 20.0, False, "CE"),
            (2021, "c", "x", "retail", "x", "hacking", None, False, "CE")]
    got = {r.year: r for r in incidents.flagged_subset(_canonical(spark, rows), ["year"]).collect()}
    assert got[2020].crypto_pct_hacking == 1.0
    assert got[2020].crypto_pct_malware is None  # flagged rows exist, none of this method
    assert got[2021].crypto_pct_hacking == 0.0  # no flagged rows at all
    assert got[2020].smart_contract_frac_all is None
    assert got[2020].crypto_log_records == pytest.approx(2.3978952728, rel=1e-9)


def test_canonical_table_has_unique_keys(spark, sf0001):
    df = incidents.canonical_incidents(spark, sf0001)
    named = df.where(~F.lower(F.trim(F.coalesce("entity", F.lit("")))).isin(*incidents.UNKNOWN_VICTIMS))
    n = named.count()
    keys = named.select("entity", "year", "method_category").distinct().count()
    assert n == keys and n > 0
    assert df.where(~F.col("year").between(2004, 2026)).count() == 0
    assert set(r.source_id for r in df.select("source_id").distinct().collect()) <= set(incidents.SOURCES)


def test_shares_sum_to_one(spark, sf0001):
    pv = incidents.method_share_pivot(spark, sf0001).toPandas()
    sec = [c for c in pv.columns if c.startswith("sector_")]
    met = [c for c in pv.columns if c.startswith("method_")]
    assert ((pv[sec].sum(axis=1) - 1).abs() < 1e-9).all()
    assert ((pv[met].sum(axis=1) - 1).abs() < 1e-9).all()


def test_feature_windows_do_not_see_the_current_year(spark):
    rows = [(2004 + i, f"e{i}", "x", "retail", "x", "hacking", float(i), i % 2 == 0, "CE")
            for i in range(8) for _ in range(i + 1)]
    m = features.with_label(features.with_series_features(
        features.yearly_aggregates(_canonical(spark, rows).withColumn("segment", F.lit("all")))))
    base = {r.year: r for r in m.collect()}
    changed = [r if r[0] != 2011 else (2011,) + r[1:6] + (1e9,) + r[7:] for r in rows]
    m2 = features.with_series_features(features.yearly_aggregates(
        _canonical(spark, changed).withColumn("segment", F.lit("all"))))
    other = {r.year: r for r in m2.collect()}
    for col in ("log_records_total_lag1", "log_records_total_roll3_mean",
                "log_records_total_roll3_std", "breach_trend_slope"):
        assert base[2011][col] == other[2011][col]


def test_outside_table_spans_the_spine(spark, sf0001):
    t = external.external_feature_table(spark, sf0001).toPandas()
    assert list(t.year) == list(range(2004, 2027))
    assert all(c.startswith("ext_") for c in t.columns if c != "year")
    # Market days end in 2017: two carried years, then NULL.
    assert t.set_index("year").loc[2020, "ext_vix_mean"] != t.set_index("year").loc[2020, "ext_vix_mean"]


def test_source_summary_accounts_for_every_kept_row(spark, sf0001):
    summary = incidents.incident_source_summary(spark, sf0001).collect()
    kept = sum(r.kept for r in summary)
    assert kept == incidents.canonical_incidents(spark, sf0001).count()
    assert all(0 <= r.kept <= r.rows_read and r.flagged <= r.kept for r in summary)
