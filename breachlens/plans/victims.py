"""A registry of victims: one stable id for each name, across all feeds, with its incident history.

A victim is a name in lower case with single spaces.  Its id is a hash of that
name alone, so it is the same in every run and does not change when records are
added, reordered or withdrawn; two names with one id would be noticed and stop
the job.  Records whose victim is unknown are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import strip_ws
from breachlens.plans.exports import source_records
from breachlens.session import scratch_folder

UNKNOWN = "undisclosed organization"


def victim_name(entity: Column) -> Column:
    """The name that tells victims apart; NULL for an unknown victim."""
    name = F.regexp_replace(F.lower(strip_ws(entity)), r"\s+", " ")
    return F.when((name != "") & (name != UNKNOWN), name)


def victim_id(victim: Column) -> Column:
    return F.xxhash64(victim)


def victim_records(records: DataFrame) -> DataFrame:
    """Records of known victims, with ``victim`` and ``victim_id``."""
    named = records.withColumn("victim", victim_name(F.col("entity"))).where("victim is not null")
    return named.withColumn("victim_id", victim_id(F.col("victim")))


def histories(records: DataFrame) -> DataFrame:
    """One row per victim of :func:`victim_records`.

    Records are first counted by spelling and source within each task, so a
    victim with a large share of all records costs no more than others.
    """
    spelled = records.groupBy("victim", "victim_id", "entity", "source_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    return spelled.groupBy("victim", "victim_id").agg(
        F.sum("n").alias("n_incidents"), F.count_distinct("entity").alias("n_spellings"),
        F.size(F.collect_set("source_id")).cast("long").alias("n_sources"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"))


def check_ids(victims: DataFrame) -> None:
    """Raise an error if two victims share an id."""
    clash = victims.groupBy("victim_id").agg(F.min("victim").alias("a"), F.max("victim").alias("b")).where("a <> b").first()
    if clash:
        raise ValueError(f"the victims {clash.a!r} and {clash.b!r} share the id {clash.victim_id}")


def register_victims(records: DataFrame, out: str) -> DataFrame:
    """Write ``victims`` and ``records``, the map from source record to victim, below ``out``; return the victims."""
    spark, known = records.sparkSession, victim_records(records)
    histories(known).write.parquet(f"{out}/victims")
    victims = spark.read.parquet(f"{out}/victims")
    check_ids(victims)
    known.select("source_id", "record_id", "victim_id").write.parquet(f"{out}/records")
    return victims


def victim_registry(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The victims of all sources' records, written with their record map below ``output_dir``."""
    return register_victims(source_records(spark, base_dir), output_dir or scratch_folder(spark, "victims"))
