"""Words, lines and bounded samples shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions.parse import bound

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hashed_sample(rows: DataFrame, key: str, size: int, by: str | None = None) -> DataFrame:
    """At most ``size`` rows (more only where keys repeat): those whose keys have the smallest hashes.

    With ``by``, as many rows of each value of that column, so that rare values
    keep their rows in a large table; up to a size of 1,000, every task cuts its
    own rows before they travel.  Only the hashes travel to find the rows, and
    the same rows come back on every run.
    """
    order = F.xxhash64(F.col(key), F.lit("sample"))
    if by is None:
        on, chosen = ["_pick"], rows.select(order.alias("_pick")).orderBy("_pick").limit(size)
    else:
        rank = F.row_number().over(Window.partitionBy(by).orderBy("_pick"))
        on, chosen = [by, "_pick"], rows.select(by, order.alias("_pick")).withColumn("_rank", rank).where(F.col("_rank") <= size)
    chosen = chosen.select(*on).distinct()
    return rows.withColumn("_pick", order).join(F.broadcast(chosen), on, "left_semi").drop("_pick")


__all__ = ["WORD", "bound", "hashed_sample", "word_count", "words"]
