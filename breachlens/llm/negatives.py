"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An anchor's positives are its best rows of the same label.  Each positive asks
for the best negatives that score no higher than itself and no lower than a
share of that.  These ranges overlap, but their upper limits cut the scores into
disjoint slots: the best rows of each slot are enough, and the best below a
positive's limit are the best of its slot and all lower ones.

Anchors are the stated query set.  They are scored against all rows in blocks of
bounded size; each task keeps the best rows of each slot, and Spark merges those.
Which rows share a task or a block changes nothing.

Rows with a NULL id or label, a NULL vector, or a NULL or infinite component take
no part.  The shorter of two vectors counts as filled up with zeros.  Ties go to
the smaller id.  Rows with the same id are never partners of each other, but each
can be chosen; of anchors with the same id, the one with the smallest label and
vector counts.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.session import written
from breachlens.sources.tables import read_table

#: Components become whole numbers of this fraction, and are held to LARGEST steps either way.
STEPS = 256
LARGEST = 2 ** 26
#: Numbers in the anchors' vectors that a block holds at most, about, and scores that a task computes at once.
BLOCK = 2 ** 20
SCORES = 2 ** 21
BEST = "anchor_id long, slot int, id long, score long"


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Whole-number vectors, cut or filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    steps = np.clip(np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -LARGEST, LARGEST)
    out = np.zeros((len(sizes), width))
    out[rows[places < width], places[places < width]] = steps[places < width]
    return out


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products as whole numbers."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if largest < 2 ** 53:
        return (rows @ anchors.T).astype(np.int64)
    return rows.astype(np.int64) @ anchors.T.astype(np.int64)


def top(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each column; of equal ones the first rows."""
    lowest = np.iinfo(np.int64).min
    seen = np.where(allowed, scores, lowest)
    limit = np.partition(seen, len(seen) - k, axis=0)[len(seen) - k] if len(seen) > k else np.full(seen.shape[1], lowest)
    above, level = seen > limit, allowed & (seen == limit)
    return np.nonzero(above | (level & (np.cumsum(level, axis=0) <= k - above.sum(axis=0))))


def best_rows(rows: DataFrame, anchors: list, k: int, slots: Callable) -> DataFrame:
    """The ``k`` best of ``rows`` in each slot of each anchor of a block.

    ``slots(scores, same)`` yields (slot, allowed) for a matrix of scores and whether
    labels are the same.
    """
    width = max((len(a.vector) for a in anchors), default=0)
    block = rows.sparkSession.sparkContext.broadcast((
        np.array([a.id for a in anchors], np.int64), np.array([a.label for a in anchors], np.int64),
        matrix(pa.array([a.vector for a in anchors], pa.list_(pa.float64())), width)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = block.value
        held = np.empty((4, 0), np.int64)
        step = max(1, SCORES // max(1, len(ids)))
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                own = part.column(0).to_numpy()
                scores = products(matrix(part.column(2), width), vectors)
                other = own[:, None] != ids
                found = [held]
                for slot, allowed in slots(scores, part.column(1).to_numpy()[:, None] == labels):
                    r, a = top(scores, allowed & other, k)
                    found.append(np.stack([a, np.full(len(a), slot), own[r], scores[r, a]]))
                held = np.concatenate(found, axis=1)
                held = held[:, np.lexsort((held[2], -held[3], held[1], held[0]))]
                new = np.flatnonzero(np.any(np.diff(held[:2], axis=1, prepend=-1), axis=0))
                held = held[:, np.arange(held.shape[1]) - np.repeat(new, np.diff(new, append=held.shape[1])) < k]
        yield pa.record_batch([ids[held[0]], held[1].astype(np.int32), held[2], held[3]], ["anchor_id", "slot", "id", "score"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(score, BEST).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("id is not null and label is not null and vector is not null").where(finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """The ``negatives`` best negatives for each of the ``positives`` of every anchor among ``rows`` (id, label, vector).

    A negative scores at most what the positive does, and at least ``percent`` of that.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = usable(rows)
    first = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    first = written(first, "anchors")
    blocks = -(-(first.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) // BLOCK)
    parts = []
    for i in range(blocks):
        anchors = first.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).collect()  # about BLOCK numbers
        chosen = written(best_rows(rows, anchors, positives, lambda scores, same: [(0, same)]), "positives")
        upper = np.full((positives, len(anchors)), np.iinfo(np.int64).min)
        place = {a.id: j for j, a in enumerate(anchors)}
        for r in chosen.where("score >= 0").collect():
            upper[r["rank"] - 1, place[r.anchor_id]] = r.score
        lowest = np.where(upper >= 0, upper, np.iinfo(np.int64).max // 100).min(axis=0, initial=np.iinfo(np.int64).max // 100)

        def slots(scores, same, upper=upper, lowest=lowest):
            near = ~same & (scores >= lowest * (percent / 100) - 1)
            for slot in range(positives):
                below = scores > upper[slot + 1] if slot + 1 < positives else True
                yield slot + 1, near & (scores <= upper[slot]) & below

        parts.append(_answers(chosen, best_rows(rows, anchors, negatives, slots), negatives, percent))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _answers(chosen: DataFrame, found: DataFrame, k: int, percent: int) -> DataFrame:
    """For each positive, the ``k`` best of its slot and the lower ones that are near enough."""
    # At most k rows of each slot, one slot for each positive.
    merged = found.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found"))
    limit = F.col("score")
    under = F.slice(F.filter("found", lambda x: -x["below"] <= limit), 1, k)
    near = F.filter(under, lambda x: -x["below"] * 100 >= limit * percent)
    return chosen.select("anchor_id", F.col("id").alias("positive_id"), "score").join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "score", F.posexplode(near).alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        F.col("score").alias("positive_score"), (-F.col("negative.below")).alias("negative_score"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``.

    Every seventh row counts under the next label, so that some rows are labelled wrongly, as in real tables.
    """
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), wrong.alias("label"),
                                                            F.col("embedding").alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
