"""Breach listings from four publishers: cleaning, status, de-duplication, summaries.

A listing row is usable when its organisation is present and is not a banner
row (text starting 'visualisation'), and its year text is a plain decimal
number whose truncation lies in 2000..2026.  Rows delivered twice are exact
copies with the same ``listing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import listing_year, strip_ws, with_count
from breachlens.operators.dedup import keep_first, priority_of
from breachlens.sources.tables import read_table
from breachlens.session import scratch_folder

# Publisher order: the first listing of a key is taken from the earliest publisher.
PUBLISHERS = ["IIB", "DBN", "DBEN", "DF1"]
MIN_YEAR, MAX_YEAR = 2000, 2026


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "breach_listings")


def distinct_listings(df: DataFrame) -> DataFrame:
    """One row per listing id (copies are identical, so any copy will do)."""
    return df.dropDuplicates(["listing_id"])


def is_banner(df: DataFrame):
    org = F.col("organisation")
    return org.isNull() | org.startswith("visualisation")


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("y", listing_year(F.col("year")))


def usable(df: DataFrame) -> DataFrame:
    """Rows with an organisation that is not a banner and a year in 2000..2026."""
    return (with_year(df.where(~is_banner(df)))
            .where(F.col("y").between(MIN_YEAR, MAX_YEAR)))


def banner_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings without legend/banner rows or missing organisations, one per id."""
    df = listings(spark, base_dir)
    kept = df.where(~is_banner(df)).select("listing_id", "source_id", "organisation", "year")
    return distinct_listings(kept)


def parse_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of records lost per listing, read from its messy text."""
    df = distinct_listings(listings(spark, base_dir).select("listing_id", "records_lost"))
    return with_count(df, "records_lost", "records").select("listing_id", "records")


def keep_first_listings(df: DataFrame) -> DataFrame:
    """First listing per (trimmed organisation, year, method) by publisher then id.

    Exact copies need no separate pass: a copy has the same key and ordering,
    so the minimum is unchanged.
    """
    rows = usable(df).select(
        "listing_id", "source_id", strip_ws(F.col("organisation")).alias("organisation"),
        F.col("y").alias("year"), "method",
        priority_of(F.col("source_id"), PUBLISHERS).alias("_prio"))
    best = keep_first(rows, ["organisation", "year", "method"], ["_prio", "listing_id"],
                      keep=["listing_id", "source_id"])
    return best.select("listing_id", "source_id", "organisation", "year", "method")


def listing_dedup_keep_first(spark: SparkSession, base_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated listings table and return it as read back."""
    out = output_dir or scratch_folder(spark, "listings-dedup")
    keep_first_listings(listings(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def listing_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publisher: usable listings before and after keep-first, and the loss."""
    df = listings(spark, base_dir)
    before = (usable(distinct_listings(df)).groupBy("source_id")
              .agg(F.count(F.lit(1)).alias("before")))
    after = keep_first_listings(df).groupBy("source_id").agg(F.count(F.lit(1)).alias("after"))
    return (before.join(after, "source_id", "left")
            .select("source_id", "before", F.coalesce("after", F.lit(0)).cast("bigint").alias("after"))
            .withColumn("dropped", F.col("before") - F.col("after")))


def listing_checks(df: DataFrame) -> DataFrame:
    """Each delivered row with its rejection reason: banner, bad_year or NULL (kept)."""
    y = listing_year(F.col("year"))
    reason = (F.when(is_banner(df), F.lit("banner"))
              .when(y.isNull() | ~y.between(MIN_YEAR, MAX_YEAR), F.lit("bad_year")))
    return df.withColumn("reason", reason)


def source_status(df: DataFrame) -> DataFrame:
    """Per publisher: rows read, distinct listings, banner and bad-year rejects, kept.

    Two aggregations instead of several COUNT DISTINCTs: first per listing
    (copies collapse, map-side), then per publisher.
    """
    checked = listing_checks(df)
    per_listing = checked.groupBy("source_id", "listing_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("reason").alias("reason"))
    return (per_listing.groupBy("source_id").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("reason") == "banner").alias("banner_rows"),
        F.count_if(F.col("reason") == "bad_year").alias("bad_year_rows"))
        .withColumn("kept_rows", F.col("listings") - F.col("banner_rows") - F.col("bad_year_rows")))


def quarantine(df: DataFrame) -> DataFrame:
    """Rejected listings (one per id) with the reason they were rejected."""
    return distinct_listings(listing_checks(df).where(F.col("reason").isNotNull()))


def listing_source_status(spark: SparkSession, base_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Write the source status table and the quarantine of rejected rows.

    Returns the status table as read back from where it was written.
    """
    out = output_dir or scratch_folder(spark, "listings-status")
    df = listings(spark, base_dir)
    source_status(df).write.mode("overwrite").parquet(f"{out}/status")
    quarantine(df).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/status")


def listing_year_source_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable listings per year and publisher, zero-filled, one column per publisher."""
    rows = usable(distinct_listings(listings(spark, base_dir)))
    return rows.groupBy(F.col("y").alias("year")).agg(
        *[F.count_if(F.col("source_id") == p).alias(f"n_{p.lower()}") for p in PUBLISHERS])


def listing_dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publisher: usable listings, year range and distinct organisations."""
    rows = usable(distinct_listings(listings(spark, base_dir)))
    return rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("y").alias("min_year"), F.max("y").alias("max_year"),
        F.count_distinct(strip_ws(F.col("organisation"))).alias("n_orgs"))
