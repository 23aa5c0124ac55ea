"""Incident briefs: text files of dated paragraphs, one row per file.

A paragraph starts at a line opening with a head 'Month YYYY:' (upper-case
ASCII letter, lower-case letters, a space, four digits, a colon).  Splitting
happens per file inside the task that reads it (``posexplode`` of a regular
expression split), so files are processed in parallel and never pass
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import strip_ws, with_currency
from breachlens.functions.rules import (BRIEF_METHOD_WORDS, BRIEF_SECTOR_GROUPS,
                                        classify_method, classify_sector, contains_any,
                                        first_match)
from breachlens.sources.tables import read_table

HEAD = r"^[A-Z][a-z]+ (\d{4}):"
SPLIT_BEFORE_HEAD = r"\n(?=[A-Z][a-z]+ \d{4}:)"
FIRST_YEAR, LAST_YEAR = 2006, 2026
LABEL_CHARS = 60


def briefs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_briefs")


def paragraphs(df: DataFrame) -> DataFrame:
    """Dated paragraphs of each brief with their 1-based position and year."""
    parts = df.select("brief_id", F.posexplode(F.split("body", SPLIT_BEFORE_HEAD)).alias("pos", "text"))
    year = F.regexp_extract("text", HEAD, 1)
    kept = parts.withColumn("year", F.when(year != "", year.cast("int")))
    kept = kept.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    return kept.select("brief_id", (F.col("pos") + 1).cast("int").alias("para_no"), "year",
                       strip_ws(F.substring("text", 1, LABEL_CHARS)).alias("label"), "text")


def brief_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated paragraphs from 2006 to 2026 with a short label."""
    return paragraphs(briefs(spark, base_dir))


def brief_loss_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dollar loss stated in each dated paragraph, with its multiplier word."""
    paras = paragraphs(briefs(spark, base_dir)).select("brief_id", "para_no", "text")
    return with_currency(paras, "text", "loss_usd").select("brief_id", "para_no", "loss_usd")


def paragraph_sector(text):
    """Keyword groups in order, the last matching group wins; default government."""
    low = F.lower(text)
    expr = F.lit("government")
    for words, sector in BRIEF_SECTOR_GROUPS:
        expr = F.when(contains_any(low, words), F.lit(sector)).otherwise(expr)
    return expr


def paragraph_method(text):
    """The first of the seven method words contained in the text; default unknown."""
    return first_match(text, [(w, w) for w in BRIEF_METHOD_WORDS], "unknown")


def brief_paragraph_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and canonical sector and method of each dated paragraph."""
    paras = paragraphs(briefs(spark, base_dir))
    raw = paras.select("brief_id", "para_no", paragraph_sector(F.col("text")).alias("sector_raw"),
                       paragraph_method(F.col("text")).alias("method_raw"))
    return raw.select("brief_id", "para_no", "sector_raw",
                      classify_sector(F.col("sector_raw")).alias("sector"), "method_raw",
                      classify_method(F.col("method_raw")).alias("method_category"))
