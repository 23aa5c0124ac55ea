"""Find passages of a benchmark in training texts with a distributed positional inverted index.

The texts are indexed where they lie: each slice of a Spark partition is a shard
that stores, for every term of the benchmark, the places where it occurs.  A
benchmark window of ``WINDOW`` words is looked up by intersecting the shard's
lists from its rarest term on, each list moved by the term's offset, until all
terms agree (exact phrase) or no place is left.  Where all but ``NEAR_MISSING`` of
a window's ``NEAR_TERMS`` rarest terms lie within ``slack`` words of their places,
the window is a proximity match.  These terms are the rarest in all texts, so
matches don't depend on how the texts are partitioned.  Windows of at most
``NEAR_TERMS`` words have no proximity matches.

Only the benchmark travels.  It is sent in blocks of at most ``BLOCK_WORDS``
words, so a benchmark of any size is checked whole.  For each block, one pass
over the texts counts the terms and another one finds the matches.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case.  An item with fewer words than a window is one window.
NULL and empty texts have no words and match nothing.  Repeated items are
reported each.  A NULL item id counts as an empty one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.hashing import slices
from breachlens.sources.tables import read_table

WINDOW = 13
BLOCK_WORDS = 1_000_000
SLACK = 5
#: Text that is indexed at once; the lists of a shard take about twenty times as much memory.
SHARD_BYTES = 3_000_000
#: How many of a window's rarest terms a proximity match looks at, and how many of them it may lack.
NEAR_TERMS, NEAR_MISSING = 5, 1
MATCHES = "array<struct<item:string,start:int,end:int>>"

_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_SPLIT).split() if text else []


class Phrases:
    """A block of benchmark items as numbered terms and distinct windows."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.width, self.terms = width, {}
        by_window = defaultdict(set)
        for item, text in items:
            ids = tuple(self.terms.setdefault(w, len(self.terms)) for w in tokens(text))
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                by_window[ids[at:at + width]].add(item)
        self.windows = sorted(by_window)
        self.items = [sorted(by_window[w]) for w in self.windows]
        self.rarest: list[list[int]] = []

    def rank(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest terms, as places in it, by the terms' counts in all texts."""
        self.rarest = [sorted(range(len(w)), key=lambda i: counts.get(w[i], 0))[:NEAR_TERMS] for w in self.windows]


class Shard:
    """Positional inverted lists of a batch of texts, for the terms of ``phrases``."""

    def __init__(self, texts: list[list[bytes]], phrases: Phrases):
        gap = phrases.width + SLACK  # keeps matches within one text
        number = phrases.terms.get
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths + gap)])
        stream = np.full(self.begins[-1], -1, np.int32)
        ids = np.fromiter(map(number, chain.from_iterable(texts), repeat(-1)), np.int32, int(self.lengths.sum()))
        done = 0
        for begin, n in zip(self.begins, self.lengths):
            stream[begin:begin + n] = ids[done:done + n]
            done += n
        places = np.flatnonzero(stream >= 0)
        self.places = places[np.argsort(stream[places], kind="stable")]
        self.counts = np.bincount(stream[places], minlength=len(phrases.terms))
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def list(self, term: int) -> np.ndarray:
        return self.places[self.starts[term]:self.starts[term + 1]]

    def find(self, window: tuple[int, ...]) -> np.ndarray:
        """Where the window begins."""
        order = sorted(range(len(window)), key=lambda i: self.counts[window[i]])
        at = self.list(window[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(at):
                break
            places = self.list(window[offset])
            next_one = np.searchsorted(places, at + offset)
            inside = next_one < len(places)
            at = at[inside][places[next_one[inside]] == at[inside] + offset]
        return at

    def near(self, window: tuple[int, ...], rarest: list[int], slack: int) -> np.ndarray:
        """Places of a rare term that has enough of the others near their places."""
        found = []
        for lead in rarest[:NEAR_MISSING + 1]:  # one of these is there in every match
            at = self.list(window[lead])
            missing = np.zeros(len(at), np.int64)
            for offset in rarest:
                if offset == lead or not len(at):
                    continue
                places, wanted = self.list(window[offset]), at + offset - lead
                missing += np.searchsorted(places, wanted - slack) == np.searchsorted(places, wanted + slack, side="right")
                at, missing = at[missing <= NEAR_MISSING], missing[missing <= NEAR_MISSING]
            found.append(at)
        return np.concatenate(found)


def _matches(phrases: Phrases, texts: list[list[bytes]], slack: int) -> tuple[list[list], list[list]]:
    """Exact matches (item, start, end), joined where they touch, and items near by, for each text."""
    shard = Shard(texts, phrases)
    exact, near = [defaultdict(list) for _ in texts], [set() for _ in texts]
    for window, items, rarest in zip(phrases.windows, phrases.items, phrases.rarest):
        if all(shard.counts[t] for t in window):
            at = shard.find(window)
            for begin, text in zip(at, np.searchsorted(shard.begins, at, side="right") - 1):
                start = int(begin - shard.begins[text])
                for item in items:
                    exact[text][item].append((start, start + len(window)))
        if slack and len(window) > NEAR_TERMS and sum(shard.counts[window[i]] > 0 for i in rarest) >= NEAR_TERMS - NEAR_MISSING:
            for text in np.unique(np.searchsorted(shard.begins, shard.near(window, rarest, slack), side="right") - 1):
                near[text].update(items)
    out = []
    for by_item in exact:
        joined = []
        for item, spans in sorted(by_item.items()):
            for start, end in sorted(spans):
                if joined and joined[-1]["item"] == item and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"item": item, "start": start, "end": end})
        out.append(joined)
    return out, [sorted(n - set(e)) for n, e in zip(near, exact)]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The items (id, text) in blocks of about ``BLOCK_WORDS`` words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // (6 * BLOCK_WORDS)
    for i in range(n):
        yield [(r.item, bytes(r.text)) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()]


def _term_counts(texts: DataFrame, phrases: Phrases) -> dict[int, int]:
    """How often each term of the phrases occurs in all rows of (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = chain.from_iterable(tokens(x.as_py()) for x in batch.column("text").cast(pa.binary()))
            found = np.fromiter(map(phrases.terms.get, words, repeat(-1)), np.int64)
            seen, n = np.unique(found[found >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], names=["term", "n"])

    # At most one row for each term of the block.
    return {r.term: r.n for r in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Benchmark passages in every row of ``docs`` (text, ...).

    Adds n_words, matches (item, start, end in words) and near_items (items
    found by proximity only).  Columns of these names are replaced.
    ``benchmark`` has item_id and text.
    """
    docs = docs.drop("n_words", "matches", "near_items")
    columns = docs.columns
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES),
                            "near_items": F.array().cast("array<string>")})
    for items in _blocks(benchmark):
        phrases = Phrases(items, width)
        phrases.rank(_term_counts(docs.select("text"), phrases) if slack else {})

        def look(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SHARD_BYTES):
                texts = [tokens(x.as_py()) for x in batch.column("text").cast(pa.binary())]
                exact, near = _matches(phrases, texts, slack)
                kept = [batch.column(c) for c in columns]
                before, near_before = batch.column("matches").to_pylist(), batch.column("near_items").to_pylist()
                kind = batch.schema.field("matches").type
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([a + b for a, b in zip(before, exact)], kind),
                     pa.array([a + b for a, b in zip(near_before, near)], pa.list_(pa.string()))],
                    names=[*columns, "n_words", "matches", "near_items"])

        out = out.mapInArrow(look, out.schema)
    return out


def covered(matches: Column) -> Column:
    """Words inside any match."""
    ordered = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, m: F.struct((a["n"] + F.greatest(m["end"] - F.greatest(a["end"], m["start"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], m["end"]).alias("end")), lambda a: a["n"]).cast("long")


def contamination(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Adds items, n_hit and contaminated: at least one word in ``one_in`` is hit."""
    return (found.withColumn("items", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))))
            .withColumn("n_hit", covered(F.col("matches")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every row of ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination(find_passages(docs, read_table(spark, base_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")
