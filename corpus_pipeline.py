"""Turn a table of documents into a training mix, stage by stage.

Every stage takes (spark, docs, base_dir) and returns the documents that it
keeps, in their own columns; the last adds how often each is taken.  ``run``
writes each stage's result to the shared checkpoint folder and reads it as the
input of the next.  All stages accept NULLs in any column, empty texts, repeated
rows, empty tables and further columns, which they pass on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm import decontaminate, lines, mixing, near_dedup, quality
from breachlens.session import written
from breachlens.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all but the text in one column, safe from its names."""
    return docs.select("doc_id", "text", *used, F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns])


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _unpacked(quality.judged(_packed(docs, "lang")).where("kept"), docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without line groups that an earlier one has; those left without a word go."""
    left = lines.remove_repeated_lines(_packed(docs))
    return _unpacked(left.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, by five-word shingles.

    Documents are told apart by id and text together, so NULL ids (which come
    last) and repeated ids do no harm.  Repeated rows are a group.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_dedup.group_near_duplicates(docs.select(key.alias("doc_id"), "text")).where("n_shingles > 0")
    found = found.groupBy(F.col("doc_id").alias("_key")).agg(F.first("component_id").alias("group"), F.count("*").alias("n"))
    found = written(found.join(docs.select(key.alias("_key"), "doc_id").distinct(), "_key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    groups = found.groupBy("group").agg(first.alias("first"), F.sum("n").alias("size")).where("size > 1")
    # Written, so that Spark knows its size when it joins it.
    copies = written(found.join(groups, "group").select("_key", (F.col("_key") == F.col("first")).alias("kept"), "n")
                     .where("not kept or n > 1"), "copies")
    rows = _packed(docs).withColumn("_key", key)
    repeated = rows.join(copies.where("kept"), "_key", "left_semi").dropDuplicates(["_key"])
    return _unpacked(rows.join(copies, "_key", "left_anti").union(repeated), docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontaminate.find_passages(_packed(docs), read_table(spark, base_dir, "benchmark"))
    return _unpacked(decontaminate.contamination(found).where("not contaminated"), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the mix, with ``repeats``: how often each is taken."""
    key = F.xxhash64("doc_id", "text")
    chosen = mixing.mix(docs.select(key.alias("doc_id"), "text", "source")).where("repeats > 0")
    chosen = chosen.groupBy(F.col("doc_id").alias("_key")).agg(F.max("repeats").alias("repeats"))
    columns = [c for c in docs.columns if c != "repeats"]
    rows = _packed(docs).withColumn("_key", key).join(chosen, "_key")
    return rows.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns], "repeats")


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", new_lines),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "corpus")
    return docs
