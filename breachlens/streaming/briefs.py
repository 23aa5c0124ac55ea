"""Typed incidents from a growing folder of text briefs, one file each.

Each run reads the files that have arrived since the last one and stops; the
checkpoint folder remembers which those are.  A batch of files has its own
folder in the incident table, which a batch that is repeated after a failure
writes again, so nothing counts twice.  Files without a dated paragraph are
listed beside the incidents; Spark passes over files of no bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import with_currency
from breachlens.plans.briefs import paragraph_method, paragraph_sector, paragraphs

INCIDENTS = "brief_id long, para_no int, year int, entity string, sector string, method string, loss_usd double"
UNDATED = "brief_id long, file_name string"


def brief_incidents(briefs: DataFrame) -> DataFrame:
    """One incident for each dated paragraph of (brief_id, body)."""
    dated = with_currency(paragraphs(briefs), "text", "loss_usd")
    return dated.select("brief_id", "para_no", "year", F.col("label").alias("entity"), paragraph_sector(F.col("text")).alias("sector"),
                        paragraph_method(F.col("text")).alias("method"), "loss_usd")


def load_new_briefs(spark: SparkSession, folder: str, checkpoint_dir: str, output_dir: str, files_per_batch: int = 100_000) -> None:
    """Add the incidents of new files in ``folder`` to the table in ``output_dir``.

    Files are UTF-8 text, named after the brief's number (``17.txt``); others are
    left unread.
    """
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder, wholetext=True)
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^(\d+)\.[^.]*$", 1).try_cast("long")
    briefs = files.select(number.alias("brief_id"), name.alias("file_name"), F.col("value").alias("body")).where("brief_id is not null")

    def write(batch: DataFrame, batch_id: int) -> None:
        at = f"{output_dir}/incidents/batch={batch_id}"
        brief_incidents(batch).write.mode("overwrite").parquet(at)
        dated = batch.sparkSession.read.schema(INCIDENTS).parquet(at).select("brief_id").distinct()
        batch.select("brief_id", "file_name").join(dated, "brief_id", "left_anti").write.mode("overwrite").parquet(
            f"{output_dir}/undated/batch={batch_id}")

    query = briefs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_incidents(spark: SparkSession, output_dir: str) -> DataFrame:
    """All incidents loaded so far."""
    return spark.read.schema(f"{INCIDENTS}, batch long").parquet(f"{output_dir}/incidents").drop("batch")


def read_undated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Files in which no dated paragraph was found."""
    return spark.read.schema(f"{UNDATED}, batch long").parquet(f"{output_dir}/undated").drop("batch")
