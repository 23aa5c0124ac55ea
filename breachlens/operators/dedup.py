"""De-duplication with a defined winner.

``dropDuplicates`` keeps an arbitrary row of each key.  :func:`keep_first` keeps
the row that is smallest by an explicit ordering, as one aggregation: the
minimum of a struct ``(order..., payload...)`` per key.  The minimum is
combined map-side, so a hot key (one organisation in a third of all rows) is
reduced inside each task before the shuffle instead of landing whole in one
task, and no window sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def priority_of(value: Column, order: Sequence[str]) -> Column:
    """0-based position of ``value`` in ``order``; values not listed sort last."""
    expr = None
    for i, v in enumerate(order):
        cond = value == F.lit(v)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
               keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` values.

    ``order`` columns are compared left to right (make the last one unique for
    a total order).  NULL keys form one group.  Returns ``key`` + ``keep``.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in key]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in keep])
