"""Counts that need one pass over the incidents, against the plainer statements of what they count."""

from pyspark.sql import functions as F

from breachlens.functions.rules import METHOD_CATEGORIES
from breachlens.plans import incidents


def test_distinct_of_known_values(spark):
    rows = [(g, m) for g in range(4) for m in METHOD_CATEGORIES[:3 * g] * 2] + [(0, None), (5, "not listed"), (5, METHOD_CATEGORIES[-1])]
    got = spark.createDataFrame(rows, "g int, m string").groupBy("g").agg(
        incidents.distinct_of(F.col("m"), METHOD_CATEGORIES).alias("n"), F.count_distinct("m").alias("plain")).collect()
    assert len(got) == 5 and all(r.n == r.plain for r in got)


def test_source_summary_matches_the_kept_rows(spark, sf0001):
    rows = incidents.source_rows(spark, sf0001).cache()
    read = {r.source_id: r["count"] for r in rows.groupBy("source_id").count().collect()}
    kept = {r.source_id: tuple(r)[1:] for r in incidents.dedup_incidents(rows).groupBy("source_id").agg(
        F.count("*"), F.count_if("is_crypto"), F.min("year"), F.max("year")).collect()}
    got = {r.source_id: tuple(r)[1:] for r in incidents.source_summary(rows).collect()}
    assert got == {s: (n, *kept.get(s, (0, 0, None, None))) for s, n in read.items()}
    rows.unpersist()
