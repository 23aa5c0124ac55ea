"""Mix documents of several sources to target weights by weighted sampling without replacement.

Every source gets a word budget in proportion to its weight, limited to a
number of epochs (passes) over the source; what a limited source cannot take is
shared again among the others.  A source first contributes all its documents
for each complete epoch.  The rest of its budget is filled by Efraimidis-
Spirakis sampling: a document with quality weight w gets the key -ln(u) / w
with a uniform u drawn from a hash of its id, and documents are taken in key
order until their summed size reaches what is left.

No source is sorted as a whole.  Keys are first summed in buckets, which shows
the bucket where a source's budget runs out; only that bucket's documents are
ordered.  One more document may close the gap that is left below the budget.

NULL texts and texts without words have size 0 and are never taken.  NULL is a
source of its own.  Repeated rows share a key and are taken together.  A
NULL or non-positive quality weight counts as the smallest weight.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.llm.text import word_count
from breachlens.session import written
from breachlens.sources.tables import read_table

MAX_EPOCHS = 3
SOURCE_WEIGHTS = (1, 2, 3)
BUCKETS = 4096
SMALLEST_WEIGHT = 0.05


def markup_free_share(text: Column) -> Column:
    """A simple quality weight: the share of characters that are neither digits nor markup symbols."""
    odd = F.regexp_count(text, F.lit(r"[0-9#*$%&|<>{}\[\]=_/\\]"))
    return 1.0 - odd / F.greatest(F.length(text), F.lit(1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Targets of sources from their sizes (source, source_size): adds weight and target.

    ``weights`` are dealt to the sources in code-point order, NULL last, and
    repeat.  The targets share the sum of all sizes by weight; no target
    exceeds ``max_epochs`` times its source's size.  The windows cover one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    ranked = (ranked.withColumn("_limit", F.col("source_size") * float(max_epochs))
              .withColumn("_level", F.col("_limit") / F.col("weight")))
    # With sources ordered by the level at which their limit binds, the limited ones come first.
    order = Window.orderBy("_level", F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(upto), F.lit(0.0))
    ranked = ranked.withColumn("_share", left / F.sum("weight").over(onward))
    # The common level is that of the first source whose limit does not bind.
    free = F.when(F.col("_share") <= F.col("_level"), F.col("_share"))
    ranked = ranked.withColumn("_common", F.max(free).over(everything))
    target = F.least(F.col("_limit"), F.coalesce("_common", "_level") * F.col("weight"))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def mix(docs: DataFrame, quality: Column | None = None, weights: Sequence[float] = SOURCE_WEIGHTS,
        max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """Decide how often each document (doc_id, text, source) enters the mix.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words wanted of its source), repeats (times the document is taken)
    and taken (repeats times size).
    """
    weight = markup_free_share(F.col("text")) if quality is None else quality
    weight = F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(SMALLEST_WEIGHT))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(2 ** 53)
    keyed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        (-F.log(uniform) / weight).alias("key"))
    # Text is read once; what follows works on these narrow rows.
    keyed = written(keyed.withColumn("bucket", F.floor(BUCKETS * F.col("key") / (1 + F.col("key"))))
                    .withColumn("named", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "mix-keys")

    sums = written(keyed.groupBy("named", "bucket").agg(F.first("source").alias("source"),
                                                        F.sum("size").alias("size")), "mix-sums")
    sizes = sums.groupBy("named").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = written(targets.withColumn("epochs", epochs)
                      .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
                      .withColumn("named", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "mix-targets")

    # The bucket in which each source's remaining budget runs out, then the last key within it.
    along = Window.partitionBy("named").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.withColumn("before", F.coalesce(F.sum("size").over(along), F.lit(0)))
            .join(targets.select("named", "rest"), "named")
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
            .select("named", "bucket", "before", "rest"))
    within = Window.partitionBy("named", "bucket").orderBy("key")
    inside = (keyed.join(edge, ["named", "bucket"])
              .withColumn("reached", F.col("before") + F.sum("size").over(within))
              .where(F.col("reached") <= F.col("rest"))
              .groupBy("named").agg(F.max("key").alias("last_key"), F.max("reached").alias("reached")))
    # One row per source: written, so that Spark knows their size when it joins them.
    cuts = written(edge.join(inside, "named", "left").select(
        "named", "bucket", "last_key", (F.col("rest") - F.coalesce("reached", "before")).alias("gap")), "mix-cuts")

    chosen = ((F.col("bucket") < F.col("edge_bucket"))
              | ((F.col("bucket") == F.col("edge_bucket")) & (F.col("key") <= F.col("last_key"))))
    rows = keyed.join(cuts.withColumnRenamed("bucket", "edge_bucket"), "named", "left") \
        .withColumn("chosen", F.coalesce(chosen, F.lit(False)))
    # One document more where that brings the source nearer to its target.
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = written(rows.where(~F.col("chosen") & (miss < F.col("gap"))).groupBy("named").agg(
        F.min(F.struct(miss.alias("miss"), F.col("key"))).key.alias("closing_key")), "mix-closing")
    extra = F.coalesce((F.col("key") == F.col("closing_key")), F.lit(False))
    repeats = F.when(F.col("size") > 0, F.col("epochs") + (F.col("chosen") | extra).cast("int")).otherwise(0)
    return (rows.join(closing, "named", "left")
            .join(targets.select("named", "source_size", "target", "epochs"), "named")
            .withColumn("repeats", repeats.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "repeats",
                    (F.col("repeats") * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes of every row of ``documents``."""
    return mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")
