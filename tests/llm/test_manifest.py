"""The manifest against a plain tree built from lists, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from breachlens.llm import manifest

SCHEMA = "source string, id long, digest string, tree string, n string, path string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, fanout):
    """Root and, for each leaf, the digests of its siblings on every level."""
    paths, level, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + fanout, len(level))) for i in range(0, len(level), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, below = [_hash(*[level[i] for i in run]) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return level[0], paths


def _rows():
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 10, "large": 700, "z": 81}
    rows = [(source, i, _hash(str(source), str(i))) for source, size in sizes.items() for i in range(size)]
    return rows + [("b", None, "0" * 64), ("b", 2, "f" * 64), ("b", 2, "f" * 64)]


@pytest.mark.parametrize("fanout", [3, 16])
def test_roots_and_proofs_match_a_plain_tree(spark, fanout):
    rows = _rows()
    got = manifest.manifest(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5), fanout).collect()
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources}
    trees = {s: _tree([r[2] for r in leaves[s]], fanout) for s in sources}
    root, above = _tree([trees[s][0] for s in sources], fanout)
    expected = [(*r, trees[s][0], root, p + up) for s, up in zip(sources, above) for r, p in zip(leaves[s], trees[s][1])]
    assert sorted(map(str, expected)) == sorted(
        str((r.source, r.id, r.digest, r.subroot, r.root, [tuple(x) for x in r.path])) for r in got)
    assert {(r.tree, r.n) for r in got} == {("x", "y")}  # columns with names used inside are passed on


def test_folding_notices_a_changed_row(spark):
    found = manifest.manifest(spark.createDataFrame([(*r, "", "", "") for r in _rows()], SCHEMA))
    ok = manifest.folded(F.col("digest"), F.col("path")) == F.col("root")
    changed = manifest.folded(F.lit("0" * 63 + "1"), F.col("path")) == F.col("root")
    assert found.select(F.every(ok), F.some(changed)).first()[:] == (True, False)


def test_fields_are_told_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", None), (None, "")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got[0] == _hash("2:ab1:c") and got[4] == _hash("0:-") and len(set(got)) == 6


def test_documents_and_empty_table(spark, sf0001, tmp_path):
    got = manifest.document_manifest(spark, sf0001).collect()
    rows = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in got) == sorted(rows)
    for r in got:
        row = rows[r.doc_id]
        values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
        assert r.leaf == _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    assert {r.verified for r in got} == {True, False} and len({r.root for r in got}) == 1
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_manifest(spark, str(tmp_path)).count() == 0
