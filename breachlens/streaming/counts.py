"""Incident counts per year and event type, kept up to date as incident files arrive.

Incident records land as Parquet files in a source folder.  A Structured
Streaming query reads each new file once, types the year (trimmed text; a
plain number truncated toward zero; anything else skipped; 2004-2026 kept)
and trims the event type (NULL stays its own group), and keeps one running
aggregate per (year, event type): the number of incidents and the first and
last arrival time.

* The running aggregates live in the query's state store, whose size is the
  number of (year, event type) groups, not the number of incidents.  No
  watermark is set, so a row counts however late it arrives.
* Incident ids are unique in the source, and the file source with its
  checkpoint processes every file exactly once, so the row count of a group is
  its number of distinct incidents.
* Every micro-batch overwrites the result table with the complete aggregate.
  A batch replayed after a failure or restart rewrites the same content, so
  the table never counts a row twice or misses one.

Stopping the query and starting it again with the same checkpoint folder
continues from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from breachlens.functions.parse import strip_ws, year_from_text

FIRST_YEAR, LAST_YEAR = 2004, 2026

# Columns of the arriving incident files that the counts need.
SOURCE_SCHEMA = StructType([
    StructField("incident_id", LongType()),
    StructField("year", StringType()),
    StructField("event_type", StringType()),
    StructField("ingested_at", TimestampType()),
])
RESULT_COLUMNS = ["year", "event_type", "n_incidents", "first_ingested", "last_ingested"]


def typed_rows(rows: DataFrame) -> DataFrame:
    """Rows with a readable year in range: (year, event_type, incident_id, ingested_at)."""
    y = year_from_text(F.col("year"))
    out = rows.select(y.alias("year"), strip_ws(F.col("event_type")).alias("event_type"),
                      "incident_id", "ingested_at")
    return out.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


def counts(rows: DataFrame) -> DataFrame:
    """Per (year, event_type): incidents, first and last arrival."""
    return rows.groupBy("year", "event_type").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"))


def start_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming count over ``source_dir``; returns the ``StreamingQuery``.

    With ``available_now`` the query processes every file present, in batches
    of ``files_per_batch`` files, and stops; otherwise it keeps polling.
    """
    stream = (spark.readStream.schema(SOURCE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    agg = counts(typed_rows(stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(output_dir)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
               files_per_batch: int = 1) -> None:
    """Process every file that has arrived since the last run, then stop."""
    query = start_counts(spark, source_dir, checkpoint_dir, output_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result table as last written."""
    return spark.read.parquet(output_dir).select(
        F.col("year").cast("int"), "event_type", F.col("n_incidents").cast("bigint"),
        "first_ingested", "last_ingested")
