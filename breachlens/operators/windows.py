"""Leak-safe window features over a per-segment series ordered by period.

Every window partitions by the segment columns, so a series of any number of
segments is spread over tasks; within a segment the frame is row-based: the
'previous' value is the previous present period (row offset, not calendar).
Frames ending at -1 exclude the current row, so a feature at period t never
sees the value at t.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def series_window(segment: Sequence[str], period: str = "year"):
    return Window.partitionBy(*segment).orderBy(period)


def lag_of(col: str, k: int, w) -> Column:
    """Value ``k`` present periods back; NULL where there is none."""
    return F.lag(col, k).over(w)


def prior_mean(col: str, k: int, w) -> Column:
    """Mean over the up to ``k`` previous rows, current excluded; NULL with none."""
    return F.avg(col).over(w.rowsBetween(-k, -1))


def prior_std(col: str, k: int, w, min_rows: int = 2) -> Column:
    """Sample standard deviation over up to ``k`` previous rows; NULL below ``min_rows``."""
    frame = w.rowsBetween(-k, -1)
    return F.when(F.count(col).over(frame) >= min_rows, F.stddev_samp(col).over(frame))


def delta(col: str, w) -> Column:
    """Value minus the previous row's value; NULL for the first row."""
    return F.col(col) - F.lag(col, 1).over(w)


def rising(delta_col: Column) -> Column:
    """1 when the change is positive, else 0 (also 0 when the change is NULL)."""
    return F.coalesce((delta_col > 0).cast("int"), F.lit(0))


def running_sum(col: str, w) -> Column:
    """Sum over all rows up to and including the current one."""
    return F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, 0))


def prior_slope(col: str, x_col: str, w, width: int = 3) -> Column:
    """Least-squares slope over the up to ``width - 1`` previous rows, current excluded.

    ``x_col`` holds the row position, e.g. ``row_number()`` over the same
    window (the slope does not depend on where x starts); fewer
    than 2 rows give 0.  With the default width 3 this is ``y[t-1] - y[t-2]``.
    """
    frame = w.rowsBetween(-(width - 1), -1)
    slope = F.regr_slope(F.col(col).cast("double"), F.col(x_col).cast("double")).over(frame)
    return F.when(F.count(col).over(frame) >= 2, F.coalesce(slope, F.lit(0.0))).otherwise(F.lit(0.0))


def growth(col: str, w) -> Column:
    """Relative change against the previous row; 0 for the first row."""
    prev = F.lag(col, 1).over(w)
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col(col).cast("double"), prev.cast("double")) - 1.0)


def diff_zero_start(col: str, w) -> Column:
    """Value minus the previous row's value; 0 for the first row or when NULL."""
    return F.coalesce(F.col(col) - F.lag(col, 1).over(w), F.lit(0.0))
