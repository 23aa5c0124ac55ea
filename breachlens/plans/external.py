"""The yearly outside-series table, 2004-2026.

Five yearly frames are built from their own tables: event-database shares
(lagged one year), state-notice shares and medians (lagged one year), the
country workforce panel, the daily market panel and the macro panel of the
large economies.  Each frame has at most one row per year, and is restricted
to the spine's years before the join, so the broadcast side of every join is
bounded by the calendar (23 rows), not by the data.

On the spine, every column gets interior gaps linearly interpolated, is
carried forward at most two years, and is clipped to its 2nd and 98th
percentiles when it has at least four known years.  Values outside a source's
coverage stay NULL, so the backtest's per-fold imputation decides them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.operators.gapfill import fill_gaps, period_spine, winsorize
from breachlens.plans import events as E
from breachlens.plans import notices as N
from breachlens.plans import panels as P

FIRST_YEAR, LAST_YEAR = 2004, 2026
FFILL_LIMIT = 2
CLIP_LOWER, CLIP_UPPER, CLIP_MIN_VALUES = 0.02, 0.98, 4

# Column renames where the outside table's name differs from the frame's own.
EVENT_NAMES = {"total_lag1": "ext_ce_total_events_lag1",
               "financial_frac_lag1": "ext_ce_financial_motive_frac_lag1"}
NOTICE_NAMES = {"total_lag1": "ext_wa_total_breaches_lag1",
                "large_frac_lag1": "ext_wa_large_breach_frac_lag1"}
MACRO_NAMES = {"stress": "ext_economic_stress"}


def _prefixed(df: DataFrame, prefix: str, names: dict[str, str]) -> DataFrame:
    cols = [F.col(c).cast("double").alias(names.get(c, f"{prefix}{c}"))
            for c in df.columns if c != "year"]
    return df.select(F.col("year").cast("int").alias("year"), *cols)


def outside_frames(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    """The five yearly frames with ``ext_`` column names."""
    return [
        _prefixed(E.incident_event_fractions(spark, base_dir), "ext_ce_", EVENT_NAMES),
        _prefixed(N.notice_external_fractions(spark, base_dir), "ext_wa_", NOTICE_NAMES),
        _prefixed(P.workforce_year_panel(spark, base_dir), "ext_", {}),
        _prefixed(P.market_year_panel(spark, base_dir), "ext_", {}),
        _prefixed(P.macro_stress_index(spark, base_dir), "ext_", MACRO_NAMES),
    ]


def external_features(spark: SparkSession, base_dir: str, first: int = FIRST_YEAR,
                      last: int = LAST_YEAR) -> DataFrame:
    """One row per year ``first``..``last``: all outside columns, gap-filled and clipped."""
    out = period_spine(spark, first, last)
    for frame in outside_frames(spark, base_dir):
        # At most one row per spine year: a calendar-bounded broadcast.
        out = out.join(F.broadcast(frame.where(F.col("year").between(first, last))), "year", "left")
    cols = [c for c in out.columns if c != "year"]
    out = fill_gaps(out, cols, limit=FFILL_LIMIT)
    return winsorize(out, cols, lower=CLIP_LOWER, upper=CLIP_UPPER, min_values=CLIP_MIN_VALUES)


def external_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly outside-series table 2004-2026, ordered by year."""
    return external_features(spark, base_dir).orderBy("year")


def _product(df: DataFrame, a: str, b: str) -> Column | None:
    if a in df.columns and b in df.columns:
        return F.col(a) * F.col(b)
    return None


def with_outside_interactions(df: DataFrame) -> DataFrame:
    """Products of outside and incident columns, each only when both columns exist."""
    pairs = {
        "ext_vix_x_georisk": ("ext_vix_mean", "ext_geo_risk_mean"),
        "ext_apt_x_crypto_lag": ("ext_ce_nation_state_frac_lag1", "crypto_breach_count_lag1"),
        "ext_ransom_x_financial": ("ext_wa_ransomware_frac_lag1", "sector_financial"),
        "ext_finmotive_x_crypto": ("ext_ce_financial_motive_frac_lag1", "ext_ce_crypto_count_lag1"),
        "ext_stress_x_crypto_lag": ("ext_economic_stress", "crypto_breach_count_lag1"),
    }
    cols = {name: e for name, (a, b) in pairs.items() if (e := _product(df, a, b)) is not None}
    return df.withColumns(cols) if cols else df
