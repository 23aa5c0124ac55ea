"""The streaming incident count against a batch count of the same rows, across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from breachlens.streaming.counts import (SOURCE_SCHEMA, counts, read_counts, run_counts,
                                         typed_rows)


def _rows(start_id, n, base):
    """Made-up incident rows: messy year texts, padded and NULL event types."""
    years = ["2019", " 2020 ", "2021.7", "2019-2020", "unknown", "", None, "1998", "2026.0"]
    types = ["Disruptive", " Exploitive ", None, "Mixed"]
    out = []
    for i in range(n):
        out.append((start_id + i, years[i % len(years)], types[i % len(types)],
                    base + dt.timedelta(hours=i * 5)))
    return out


def test_restart_counts_each_row_once(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    first = _rows(1, 60, dt.datetime(2021, 1, 1))
    second = _rows(1000, 45, dt.datetime(2021, 3, 1))
    spark.createDataFrame(first, SOURCE_SCHEMA).repartition(3).write.parquet(landing)
    run_counts(spark, landing, ckpt, out, files_per_batch=1)
    after_first = {(r.year, r.event_type): r.n_incidents for r in read_counts(spark, out).collect()}
    # Running again with nothing new changes nothing.
    run_counts(spark, landing, ckpt, out, files_per_batch=1)
    assert {(r.year, r.event_type): r.n_incidents for r in read_counts(spark, out).collect()} == after_first
    spark.createDataFrame(second, SOURCE_SCHEMA).repartition(2).write.mode("append").parquet(landing)
    run_counts(spark, landing, ckpt, out, files_per_batch=2)
    got = sorted(read_counts(spark, out).collect(), key=lambda r: (r.year, str(r.event_type)))
    batch = counts(typed_rows(spark.createDataFrame(first + second, SOURCE_SCHEMA)))
    want = sorted(batch.collect(), key=lambda r: (r.year, str(r.event_type)))
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert any(r.event_type is None for r in got)
    assert {r.event_type for r in got} - {None} == {"Disruptive", "Exploitive", "Mixed"}
    assert {r.year for r in got} == {2019, 2020, 2021, 2026}


def test_typed_rows_year_rules(spark):
    df = spark.createDataFrame(_rows(1, 9, dt.datetime(2020, 1, 1)), SOURCE_SCHEMA)
    got = {r.incident_id: r.year for r in typed_rows(df).select("incident_id", "year").collect()}
    assert got == {1: 2019, 2: 2020, 3: 2021, 9: 2026}
    assert typed_rows(df).where(F.col("event_type") == "Exploitive").count() == 1
