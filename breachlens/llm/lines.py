"""Remove groups of lines that occur in several places of a corpus.

A group is at least ``MIN_LINES`` neighbouring non-blank lines with the blank
lines between them.  Every smallest group of every text is compared over the
whole corpus by a cryptographic digest of its bytes, and all but the first (by id,
then place) are removed.  A longer group consists of smallest ones, so it goes whole,
wherever it begins and ends.  Each line that goes has an equal one before it
that stays.  Where a text repeats a group so closely that the copy overlaps the
first one, the first one stays whole.

Groups travel as digests of 256 bits, for which no two different inputs are
known.  Rows with a NULL id or NULL text stay as they are and are compared with
nothing.  Rows that repeat an id have their common groups kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breachlens.session import written
from breachlens.sources.tables import read_table

MIN_LINES = 2


def groups(text: bytes) -> list[tuple[int, int, bytes]]:
    """Every run of ``MIN_LINES`` non-blank lines of a text as (first line, end line, bytes)."""
    lines = text.split(b"\n")
    full = [i for i, line in enumerate(lines) if line.strip()]
    return [(a, b + 1, b"\n".join(lines[a:b + 1])) for a, b in zip(full, full[MIN_LINES - 1:])]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        at, firsts, ends, digests = [], [], [], []
        for i, text in enumerate(batch.column("text")):
            for first, end, part in groups(text.as_py()):
                at.append(i)
                firsts.append(first)
                ends.append(end)
                digests.append(hashlib.blake2b(part, digest_size=32).digest())
        at = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(at), batch.column("key").take(at), pa.array(firsts, pa.int32()), pa.array(ends, pa.int32()),
             pa.array(digests, pa.binary())], names=["doc_id", "key", "first", "end", "digest"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the given ranges of lines."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, drop in zip(batch.column("text"), batch.column("drop").to_pylist()):
            text = text.as_py()
            lines = [] if text is None else text.split(b"\n")
            gone = {i for x in drop or () for i in range(x["begin"], min(x["end"], len(lines)))}
            counts.append(len(lines))
            removed.append(len(gone))
            texts.append(None if text is None else b"\n".join(x for i, x in enumerate(lines) if i not in gone).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["row", "text", "n_lines", "n_removed_lines"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated groups; adds or replaces n_lines and n_removed_lines.

    Rows are told apart by id and text together, so rows that share an id each
    lose only their own lines.  Other columns are passed on, whatever their names.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), key, F.col("text").cast("binary").alias("text"))
    found = written(texts.mapInArrow(_digests, "doc_id long, key long, first int, end int, digest binary"), "line-groups")
    place = F.struct("doc_id", "key", "first")
    repeated = (found.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                .where("kept <> last").select("digest", "kept"))
    later = found.join(repeated, "digest").where(place != F.col("kept"))
    # A copy that overlaps the first one goes from where that ends.
    begin = F.when(F.col("kept.key") == F.col("key"), F.greatest("first", F.col("kept.first") + F.col("end") - F.col("first"))) \
        .otherwise(F.col("first"))
    drop = later.groupBy("key").agg(F.collect_set(F.struct(begin.alias("begin"), "end")).alias("drop"))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(key, F.struct(*others).alias("row"), F.col("text").cast("binary").alias("text")).join(
        drop, "key", "left").select("row", "text", "drop")
    schema = StructType([rows.schema["row"]]).add("text", "string").add("n_lines", "long").add("n_removed_lines", "long")
    left = rows.mapInArrow(_without, schema)
    return left.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], "n_lines", "n_removed_lines")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``documents`` without the line groups that an earlier document has."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
