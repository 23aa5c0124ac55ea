"""Remove word passages that occur more than once in a corpus, in whatever documents.

A window of ``WINDOW`` words whose word sequence also starts anywhere else is a
repeat, and every word inside a repeat is removed.  Windows are found level by
level.  First come windows of half the length.  Of all half windows inside a
full one, only the one with the smallest hash is counted, and equal full
windows agree on it.  Where such a half window repeats, the full windows around
it are candidates at the next level; all others are settled without being
counted.  ``longer_passages`` goes on from there: repeated windows are extended
to twice their length again and again until none survives.

Words are runs of anything but ASCII white space, compared as they are.  NULL
texts and texts shorter than a window lose nothing.  Rows are told apart by id
and text together, so NULL ids are fine, and rows that are equal repeat each
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breachlens.llm.hashing import hashes, windows
from breachlens.session import written
from breachlens.sources.tables import read_table

WINDOW = 35
PLACES = "window long, _key long, place int"


def _batch(keys: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows (window, _key, place) from the (hashes, places) of each text."""
    sizes = [len(p) for _, p in found]
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind, copy=False)
    return pa.RecordBatch.from_arrays(
        [pa.array(join([h for h, _ in found], np.uint64).view(np.int64)), pa.array(np.repeat(keys, sizes)),
         pa.array(join([p for _, p in found], np.int32))], names=["window", "_key", "place"])


def anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The half window with the smallest hash inside each full window: hashes and places."""
    half = (width + 1) // 2
    inner = windows(words, half)
    span = width - half + 1
    if len(inner) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    places = np.unique(np.lib.stride_tricks.sliding_window_view(inner, span).argmin(axis=1)
                       + np.arange(len(inner) - span + 1))
    return inner[places], places.astype(np.int32)


def around(places: np.ndarray, width: int, count: int) -> np.ndarray:
    """Starts of the full windows, of ``count``, that hold a half window at one of the places."""
    half = (width + 1) // 2
    marks = np.zeros(count + 1, np.int64)
    np.add.at(marks, np.clip(places - (width - half), 0, count), 1)
    np.add.at(marks, np.clip(places + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(marks[:-1]) > 0).astype(np.int32)


def repeated(found: DataFrame) -> DataFrame:
    """Places of the windows that occur more than once, by text: _key, places."""
    again = found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return found.join(again, "window").groupBy("_key").agg(F.collect_set("place").alias("places"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("_key"),
                                                 F.col("text").cast("binary").alias("text"))


def repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Starts of repeated windows in each text of (doc_id, text): _key, places."""
    texts = _keyed(docs)

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(batch.column(0).to_numpy(), [anchors(hashes(t.as_py().split()), width) for t in batch.column(1)])

    def next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, places in zip(batch.column(1), batch.column(2)):
                full = windows(hashes(text.as_py().split()), width)
                starts = around(places.values.to_numpy(), width, len(full))
                found.append((full[starts], starts))
            yield _batch(batch.column(0).to_numpy(), found)

    halves = repeated(written(texts.mapInArrow(first_level, PLACES), "half-windows"))
    return repeated(written(texts.join(halves, "_key").mapInArrow(next_level, PLACES), "windows"))


def longer_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Starts of repeated windows of ``width`` words, twice as many, and so on until none repeats: width, _key, places.

    A long window can repeat only where both its halves do, so each level counts
    what the one before it left.  There are as many levels as the longest repeat
    allows.
    """
    texts = _keyed(docs)
    level = written(repeated_passages(docs, width), "repeats")
    out = level.select(F.lit(width).alias("width"), "_key", "places")
    while not level.isEmpty():
        def doubled(batches: Iterator[pa.RecordBatch], half: int = width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for text, places in zip(batch.column(1), batch.column(2)):
                    starts = places.values.to_numpy()
                    starts = np.intersect1d(starts, starts - half)
                    found.append((windows(hashes(text.as_py().split()), 2 * half)[starts], starts))
                yield _batch(batch.column(0).to_numpy(), found)

        level = written(repeated(written(texts.join(level, "_key").mapInArrow(doubled, PLACES), "windows")), "repeats")
        width *= 2
        out = out.union(level.select(F.lit(width), "_key", "places"))
    return out


def remove_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) without text, with n_words, n_removed and kept_text.

    kept_text has the words left, joined by a space.  Columns of these names are
    replaced; others are passed on, whatever their names.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, left = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = (text.as_py() or b"").split()
                keep = np.ones(len(words), bool)
                if places.is_valid:
                    marks = np.zeros(len(words) + 1, np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(marks, starts, 1)
                    np.add.at(marks, starts + width, -1)
                    keep = np.cumsum(marks[:-1]) == 0
                counts.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                left.append(b" ".join([w for w, k in zip(words, keep) if k] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                names=["row", "n_words", "n_removed", "kept_text"])

    others = [c for c in docs.columns if c != "text"]
    rows = (docs.select(F.struct(*others).alias("row"), F.xxhash64("doc_id", "text").alias("_key"),
                        F.col("text").cast("binary").alias("text"))
            .join(repeated_passages(docs, width), "_key", "left").select("row", "text", "places"))
    schema = StructType([rows.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return rows.mapInArrow(cut, schema).select(*[F.col("row")[c].alias(c) for c in others], "n_words", "n_removed", "kept_text")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated passages."""
    left = remove_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
