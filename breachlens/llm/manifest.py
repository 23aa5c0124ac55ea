"""A Merkle manifest of a table: one root digest that vouches for every row, and a proof for each row.

Rows are the leaves of one tree for each source; the roots of these trees are
the leaves of a last tree.  Every ``fanout`` consecutive nodes have a parent, the
last few of a level too.  Each level is one window over the nodes in order: lag
and lead columns of fixed offsets, blanked by a node's slot and the length of its
run, hold the siblings, and the first node of a run hashes the parent.  From the
top down, each node then adds its siblings to its parent's proof.

Windows span a few runs, not a source, so a source with most of the rows is
spread over many tasks.  Repeated rows are leaves of their own.  NULL values,
ids and sources have digests like all others, NULL sources and ids come first, and
very long texts are hashed where they lie and never moved.  An empty table has no
roots and an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.session import written
from breachlens.sources.tables import read_table

FANOUT = 16
#: Runs of siblings that a window spans.
RUNS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column | str) -> Column:
    """SHA-256 of joined texts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: the length in bytes and the value of each field, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows (tree, ...) with their place ``pos`` in their tree, from 0, and the tree's size ``n``.

    Rows are dealt out by ranges, so a large tree is counted by many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = F.monotonically_increasing_id()
    ranges = written(ranges.select("*", F.shiftright(at, 33).alias("part"), at.alias("at")), "ranges")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    parts = written(parts.select("tree", "part", F.sum("rows").over(whole).alias("n"),
                                 (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")), "parts")
    return ranges.join(parts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with their parent's place, their slot below it, and their siblings' digests to the ``left`` and ``right``."""
    near = Window.partitionBy("tree", F.floor(F.col("pos") / (fanout * RUNS))).orderBy("pos")
    slot = F.col("pos") % fanout
    run = F.least(F.lit(fanout), F.col("n") - F.col("pos") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(fanout - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("digest", k).over(near)) for k in range(1, fanout)]
    return nodes.select("*", F.floor(F.col("pos") / fanout).alias("parent"), slot.alias("slot"),
                        F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def levels(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """The nodes (tree, n, pos, digest) of each level, from the leaves up to the last root."""
    out = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        first = with_siblings(out[-1].where("n > 1"), fanout).where("slot = 0")
        out.append(written(first.select("tree", F.ceil(F.col("n") / fanout).alias("n"), F.col("parent").alias("pos"),
                                        digest("digest", "right").alias("digest")), "nodes"))
        most = -(-most // fanout)
    return out


def tree_roots(nodes: Sequence[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's root."""
    tops = [level.where("n = 1").select("tree", "digest") for level in nodes]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def with_proofs(nodes: Sequence[DataFrame], above: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The leaves with ``path`` and ``roots``.

    ``above`` (tree, path, roots) says how each tree's root goes on.  A path has
    the siblings (left, right) on each level, from the leaf upwards.
    """
    known = None
    for level in reversed(nodes):
        # A root has no siblings: what lies above it takes the place of its parent.
        tops = level.where("n = 1").select("tree", "digest").join(above, "tree").select(
            "tree", F.lit(0).cast("long").alias("parent"), "path", F.concat(F.array("digest"), "roots").alias("roots"))
        upper = tops if known is None else tops.union(known)
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        found = with_siblings(level, fanout).join(upper, ["tree", "parent"]).withColumn("path", F.concat(own, "path"))
        if level is nodes[0]:
            return found.drop("parent", "slot", "left", "right", "n", "pos")
        known = written(found.select("tree", F.col("pos").alias("parent"), "path", "roots"), "paths")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def manifest(rows: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Proofs of rows (source, id, digest, ...): their columns with subroot, root and path.

    Leaves are in the order of ids within their source, then of digests, and sources
    in the order of their bytes, NULL first.  Other columns are passed on, whatever
    their names.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    packed = rows.select(tree.alias("tree"), "id", "digest", F.struct("*").alias("row"))
    nodes = levels(numbered(packed, ["id", "digest"]), fanout)
    roots = tree_roots(nodes).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    end = rows.sparkSession.range(1).selectExpr(
        "'' as tree", "cast(array() as array<struct<left:string,right:string>>) as path", "cast(array() as array<string>) as roots")
    top = with_proofs(levels(numbered(roots, ["of"]), fanout), end, fanout)
    above = written(top.select(F.col("of").alias("tree"), "path", "roots"), "roots")
    found = with_proofs(nodes, above, fanout)
    own = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    return found.select(*[F.col("row")[c].alias(c) for c in own], F.col("roots")[0].alias("subroot"),
                        F.col("roots")[1].alias("root"), "path")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of ``documents``, and a trial of it: a fifth of the rows come back with their text in lower case.

    A row is verified if its digest as it came back, with its siblings, leads to the root.
    """
    docs = read_table(spark, base_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    seen = F.when(altered, leaf_digest(*[lowered if c == "text" else F.col(c) for c in FIELDS]))
    leaves = docs.select("source", F.col("doc_id").alias("id"), leaf_digest(*map(F.col, FIELDS)).alias("digest"), seen.alias("seen"))
    found = manifest(leaves).withColumn("folded_root", folded(F.coalesce("seen", "digest"), F.col("path")))
    return found.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                        proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
