"""Group near-duplicate documents: MinHash signatures in an inverted index, then exact set comparison.

A document's set holds its distinct word shingles.  Documents with equal sets
form a class, and only one of each class is compared.

1. Every class gets ``SIGNATURE`` MinHash coordinates and is posted under each
   coordinate's value.  Two sets with similarity s agree in a coordinate with
   probability s, so pairs with too few agreements for the threshold are dropped.
2. Prefix merging: a pair with m agreements shares one of the rarest
   ``SIGNATURE - m + 1`` postings of either side, so only those are kept,
   and classes with fewer than m shared postings leave at once.
3. Within a posting, agreements are counted for members that are not yet in the
   same family; the others are skipped.
4. Families are small enough to compare whole sets.  Links with a similarity of
   ``threshold`` or more connect documents into components.

Postings and families larger than a block are dealt out as pairs of blocks, so
every pair still meets in some task and no task holds a large group.  The counts
miss a pair at the threshold at most once in 10^5, and more similar ones less often.

Texts are lower-cased in A-Z and split at ASCII white space.  A text with fewer
words than a shingle is one shingle.  Texts that are NULL or have no words have
an empty set and no links.  Repeated rows belong together.  Rows with a NULL id
are returned with NULL component_id and kept true.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.graph import components
from breachlens.llm.hashing import hashes, mixed, whole_groups, windows
from breachlens.session import written
from breachlens.sources.tables import read_table

SIGNATURE = 64
MAX_MISSED = 1e-5
POSTING_BLOCK = 4096
FAMILY_BLOCK = 4_000_000  # shingles
_FACTORS = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Agreements that two sets of this similarity have, but for ``MAX_MISSED`` of such pairs."""
    s, missed = percent / 100, 0.0
    for n in range(SIGNATURE + 1):
        missed += math.comb(SIGNATURE, n) * s ** n * (1 - s) ** (SIGNATURE - n)
        if missed > MAX_MISSED:
            break
    if n == 0:
        raise ValueError(f"signatures are too short to find pairs with a similarity of {percent} %")
    return n


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = hashes((text or b"").lower().split())
    return np.unique(windows(words, min(width, len(words)))) if len(words) else words


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(np.array([(found * f).min() for f in _FACTORS]).view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "signature"])
    return sign


def in_blocks(rows: DataFrame, group: str, blocks) -> DataFrame:
    """Rows with a task group ``_g`` for every pair of blocks that their group is cut into."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("_n"))
    return (rows.withColumn("_n", F.greatest(blocks.cast("long"), F.lit(1))).withColumn("_b", block)
            .withColumn("_o", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
            .withColumn("_g", F.xxhash64(group, F.least("_b", "_o"), F.greatest("_b", "_o"))).drop("_n", "_b", "_o"))


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _link_batch(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64))
    return pa.RecordBatch.from_arrays([join(a), join(b)], names=["a", "b"])


def _families(matches: int):
    def families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between members of a posting that agree in enough coordinates, as a spanning forest."""
        for table in whole_groups(batches, "_g"):
            groups, docs = table.column("_g").to_numpy(), table.column("doc_id").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint16).reshape(len(docs), SIGNATURE)
            parent = np.arange(len(docs))
            left = np.arange(len(docs))
            for shift in range(1, len(docs)):
                left = left[left + shift < len(docs)]
                left = left[groups[left] == groups[left + shift]]
                if not len(left):
                    break
                apart = left[parent[left] != parent[left + shift]]
                near = apart[(signatures[apart] == signatures[apart + shift]).sum(axis=1) >= matches]
                for i in near:
                    a, b = sorted((_root(parent, i), _root(parent, i + shift)))
                    parent[b] = a
                if len(near):
                    while (parent != parent[parent]).any():
                        parent = parent[parent]
            joined = np.flatnonzero(parent != np.arange(len(docs)))
            yield _link_batch([docs[joined]], [docs[parent[joined]]])
    return families


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect sets of sufficient similarity, as a spanning forest."""
    out, open_ = [], list(range(len(sets)))
    sizes = np.array([len(x) for x in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    mark = np.zeros(max(int(i[-1]) for i in ids) + 1, bool)
    while open_:
        reached = [open_.pop(0)]
        while reached and open_:
            one = reached.pop()
            mark[ids[one]] = True
            others = np.array(open_)
            others = others[(100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one]))]
            common = np.array([np.count_nonzero(mark[ids[o]]) for o in others], np.int64)
            mark[ids[one]] = False
            if len(others):
                near = others[100 * common >= percent * (sizes[others] + sizes[one] - common)]
                out += [(one, int(o)) for o in near]
                reached += [int(o) for o in near]
                gone = set(near.tolist())
                open_ = [o for o in open_ if o not in gone] if gone else open_
    return out


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_g"):
            groups, docs = table.column("_g").to_numpy(), table.column("doc_id").to_numpy()
            texts = table.column("text")
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(docs)]
            a, b = [], []
            for begin, end in zip(cuts, cuts[1:]):
                if end - begin > 1:
                    links = linked([shingles(texts[int(i)].as_py(), width) for i in range(begin, end)], percent)
                    a.append(docs[[begin + x for x, _ in links]] if links else docs[:0])
                    b.append(docs[[begin + y for _, y in links]] if links else docs[:0])
            yield _link_batch(a, b)
    return confirm


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate rows of (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest id in the component)
    and kept (whether the row has that id).  ``percent`` is the least similarity, 17 or more.
    """
    matches = least_matches(percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = written(texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, digest binary, signature array<long>"),
                     "signatures")
    classes = written(signed.where("digest is not null and doc_id is not null").groupBy("digest")
                      .agg(F.min("doc_id").alias("first_id")), "classes")
    members = signed.join(classes.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"]) \
        .select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"])
    members = written(members, "class-members")

    # Postings that more than one class shares, then the rarest of each class.
    posted = members.select("doc_id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    prefix = (posted.join(shared, "value").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("size", "value"))).alias("found"))
              .where(F.size("found") >= matches)
              .select("doc_id", F.slice("found", F.lit(1), F.size("found") - matches + 1).alias("found")))
    # Sixteen bits of each coordinate are enough to count agreements.
    short = F.concat(*[F.unhex(F.lpad(F.hex(F.get("signature", F.lit(i)).bitwiseAND(F.lit(65535))), 4, "0"))
                       for i in range(SIGNATURE)])
    rows = (prefix.join(members.select("doc_id", short.alias("short")), "doc_id")
            .select("doc_id", "short", F.explode("found").alias("x")).select("doc_id", "short", "x.size", "x.value"))
    rows = in_blocks(rows, "value", F.ceil(F.col("size") / POSTING_BLOCK)).select("_g", "doc_id", "short")
    families = components(rows.repartition("_g").sortWithinPartitions("_g").mapInArrow(_families(matches), "a long, b long"))

    # Whole sets within each family.
    sized = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")) \
        .join(members.select("doc_id", "n_shingles"), "doc_id")
    weights = sized.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    tasks = in_blocks(sized.join(weights, "family"), "family", F.ceil(F.col("weight") / FAMILY_BLOCK)).select("doc_id", "_g")
    confirmed = (texts.dropna(subset=["text"]).join(tasks, "doc_id").repartition("_g").sortWithinPartitions("_g")
                 .select("_g", "doc_id", "text").mapInArrow(_confirm(width, percent), "a long, b long"))
    found = components(confirmed)

    by_class = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return (signed.select("doc_id", "n_shingles", "digest").join(by_class, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all rows of ``documents`` by two-word shingles."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), width=2)
