"""Where duplicate incidents went: each lost row with the source of the row kept instead.

The winner of a group of duplicates has to reach every row that lost to it.  A
group can hold a large share of all rows, so its rows are spread over ``SHARDS``
by their ids, and the winner is sent once to every shard that the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.plans import incidents as I
from breachlens.session import scratch_folder

KEY = ["entity", "year", "method_category"]
SHARDS = 64


def lost_rows(rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` (canonical, before de-duplication) that an earlier duplicate replaces.

    Columns: source_id, row_key, row_sub, winner_source_id, winner_row_key, winner_row_sub.
    """
    own = F.struct("source_priority", "row_key", "row_sub", "source_id")
    named = rows.where(I.known_victim(F.col("entity"))).select(*KEY, own.alias("row"), F.pmod(
        F.xxhash64("source_id", "row_key", "row_sub"), F.lit(SHARDS)).alias("shard"))
    shards = named.groupBy(*KEY, "shard").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    winners = shards.groupBy(*KEY).agg(F.min("first").alias("winner"), F.sum("n").alias("n")).where("n > 1").drop("n")
    sent = shards.select(*KEY, "shard").join(winners, KEY)
    return named.join(sent, [*KEY, "shard"]).where("row > winner").select(
        "row.source_id", "row.row_key", "row.row_sub", F.col("winner.source_id").alias("winner_source_id"),
        F.col("winner.row_key").alias("winner_row_key"), F.col("winner.row_sub").alias("winner_row_sub"))


def report(rows: DataFrame, lost: DataFrame) -> DataFrame:
    """Per source: rows before and after de-duplication, and those lost to its own rows and to earlier sources."""
    before = rows.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows_before"))
    same = F.col("source_id") == F.col("winner_source_id")
    gone = lost.groupBy("source_id").agg(F.count_if(same).alias("lost_same"), F.count_if(~same).alias("lost_earlier"))
    counts = before.join(gone, "source_id", "left").fillna(0, ["lost_same", "lost_earlier"])
    after = F.col("rows_before") - F.col("lost_same") - F.col("lost_earlier")
    return counts.select("source_id", "rows_before", after.alias("rows_after"), "lost_same", "lost_earlier")


def canonical_dedup_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report over all nine feeds; the lost rows are written to ``lost`` below ``output_dir``."""
    out = output_dir or scratch_folder(spark, "duplicates")
    slim = I.source_rows(spark, base_dir).select(*KEY, "source_id", "source_priority", "row_key", "row_sub")
    slim.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    lost_rows(rows).write.parquet(f"{out}/lost")
    return report(rows, spark.read.parquet(f"{out}/lost"))
