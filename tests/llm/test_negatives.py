"""Hard negatives against a full ranking of all rows, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from breachlens.llm import negatives

SCHEMA = "id long, label int, vector array<double>, score string, slot string"


def _rows():
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.choice([0.1, 0.3, 0.5, -0.2]) + i % 2 * 0.01 for _ in range(4)]) for i in range(300)]
    rows += [(i, i % 3, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 420)]  # many equal scores
    rows += [(500, 1, None), (510, None, [0.5] * 4), (520, 1, [0.5, None, 0.5, 0.5]), (530, 1, [math.nan] * 4),
             (540, 1, [math.inf, 0.0, 0.0, 0.0]), (None, 1, [0.5] * 4), (550, 1, []), (560, 2, [0.5, 0.5]),
             (570, 2, [9000.0, 0.1, 0.1, 0.1]), (580, 9, [0.4] * 4), (590, 1, [-0.5] * 4), (7, 1, [0.5] * 4)]
    return rows


def _expected(rows, percent=80, k=5):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None
            and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, vector in good:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in good if j != i)
            for below, positive, _ in [s for s in scored if s[2] == label][:k]:
                near = [s for s in scored if s[2] != label and percent * -below <= 100 * -s[0] <= 100 * -below][:k]
                out += [(i, positive, rank, s[1], -below, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("parts, block", [(1, 2 ** 20), (7, 50)])
def test_matches_full_ranking_however_rows_are_dealt(spark, monkeypatch, parts, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "SCORES", 40 * block)
    rows = _rows()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(parts)
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()]
    assert sorted(got) == _expected(rows)


def test_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(*r, "", "") for r in _rows()], SCHEMA)
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df.where("label = 1"), F.col("id") % 10 == 0).count() == 0


def test_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    again = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding) for r in rows
             if r.vec_id is not None]
    got = sorted(tuple(r) for r in negatives.embedding_negatives(spark, odd).collect())
    assert got == [r for r in _expected(again) if r[0] % 100 == 0]
