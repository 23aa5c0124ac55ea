"""Yearly feature matrix of the canonical incident table, per segment and year.

Steps, in the order they decide column order (which matters for pruning):

1. one grouped aggregation per (segment, year): core counts and sums, the
   share of every sector and method category, and the crypto-flagged subset;
2. leak-safe windows per segment over present years: lags 1-3, prior rolling
   means and standard deviation, deltas, rising flags, running total, slopes;
3. interaction terms;
4. the label: crypto-flagged share above the segment's median share;
5. screening: drop the label-bearing columns, keep columns whose sample
   standard deviation exceeds 0.10, then drop each column whose absolute
   correlation with an earlier column exceeds 0.90.

The matrix has one row per (segment, year), so after step 1 it is small
whatever the size of the incident table; it is written once and the screening
passes read the written copy.  Segments default to one segment ``all``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.rules import METHOD_CATEGORIES, SECTOR_CATEGORIES
from breachlens.operators import windows as W
from breachlens.operators.screen import pair_correlations, spread
from breachlens.plans import incidents as I
from breachlens.session import scratch_folder

LARGE_RECORDS = 1_000_000
ROLL_COLUMNS = ["total_breaches", "log_records_total", "crypto_breach_count", "large_breach_count",
                "crypto_log_records", "crypto_smart_contract_count", "smart_contract_frac_all"]
TREND_COLUMNS = ["total_breaches", "log_records_total", "crypto_breach_count"]
TARGET_COLUMNS = ["crypto_breach_count", "total_records", "total_breaches", "crypto_fraction"]
KEY = ["segment", "year"]
MIN_SPREAD = 0.10
MAX_CORR = 0.90


def yearly_aggregates(df: DataFrame) -> DataFrame:
    """Core counts, category shares and flagged-subset features per (segment, year),
    in a single aggregation of the incident rows."""
    rec, flag, m = F.col("records_affected"), F.col("is_crypto"), F.col("method_category")
    n = F.count(F.lit(1))
    core = [
        n.alias("total_breaches"),
        F.count_if(flag).cast("double").alias("crypto_breach_count"),
        F.coalesce(F.sum(rec), F.lit(0.0)).alias("total_records"),
        F.coalesce(F.avg(rec), F.lit(0.0)).alias("mean_records"),
        F.log1p(F.coalesce(F.max(rec), F.lit(0.0))).alias("log_max_records"),
        F.count_distinct("entity").alias("unique_entities"),
        I.distinct_of(m, METHOD_CATEGORIES).alias("unique_methods"),
        I.distinct_of(F.col("source_id"), I.SOURCES).alias("source_diversity"),
        F.count_if(rec > LARGE_RECORDS).alias("large_breach_count")]
    shares = ([(F.count_if(F.col("sector") == v) / n).alias(f"sector_{v}") for v in SECTOR_CATEGORIES] +
              [(F.count_if(m == v) / n).alias(f"method_{v}") for v in METHOD_CATEGORIES])
    flagged = [
        F.count_if(flag).alias("_nf"),
        I.distinct_of(F.when(flag, m), METHOD_CATEGORIES).alias("crypto_unique_methods"),
        I.distinct_of(F.when(flag, F.col("sector")), SECTOR_CATEGORIES).alias("crypto_unique_sectors"),
        F.log1p(F.coalesce(F.sum(F.when(flag, rec)), F.lit(0.0))).alias("crypto_log_records"),
        *[F.count_if(flag & (m == v)).alias(f"_f_{v}") for v in I.FLAGGED_METHODS],
        F.count_if(m == "smart_contract_exploit").alias("_sc_all")]
    g = df.groupBy(*KEY).agg(*core, *shares, *flagged)
    pct = [(F.when(F.col("_nf") == 0, F.lit(0.0))
            .when(F.col(f"_f_{v}") > 0, F.col(f"_f_{v}") / F.col("_nf"))).alias(f"crypto_pct_{v}")
           for v in I.FLAGGED_METHODS]
    return g.select(
        *KEY, "total_breaches", "crypto_breach_count",
        (F.col("crypto_breach_count") / F.col("total_breaches")).alias("crypto_fraction"),
        "total_records", F.log1p("total_records").alias("log_records_total"), "mean_records",
        "log_max_records", "unique_entities", "unique_methods", "source_diversity",
        "large_breach_count",
        *[f"sector_{v}" for v in SECTOR_CATEGORIES], *[f"method_{v}" for v in METHOD_CATEGORIES],
        "crypto_unique_methods", "crypto_unique_sectors", "crypto_log_records", *pct,
        F.col("_f_smart_contract_exploit").cast("double").alias("crypto_smart_contract_count"),
        F.when(F.col("_sc_all") > 0, F.col("_sc_all") / F.col("total_breaches"))
        .alias("smart_contract_frac_all"))


def with_series_features(yr: DataFrame) -> DataFrame:
    """Add lags, prior rolling statistics, deltas, running total, slopes and interactions."""
    w = W.series_window(["segment"])
    cols: dict[str, Column] = {}
    for c in ROLL_COLUMNS:
        for k in (1, 2, 3):
            cols[f"{c}_lag{k}"] = W.lag_of(c, k, w)
        for k in (2, 3):
            cols[f"{c}_roll{k}_mean"] = W.prior_mean(c, k, w)
    cols["log_records_total_roll3_std"] = W.prior_std("log_records_total", 3, w)
    for c in TREND_COLUMNS:
        d = W.delta(c, w)
        cols[f"{c}_delta"] = d
        cols[f"{c}_rising"] = W.rising(d)
    cols["cumulative_crypto"] = W.running_sum("crypto_breach_count", w)
    out = yr.withColumn("_rn", F.row_number().over(w)).withColumns(cols)
    out = out.withColumns({
        "breach_trend_slope": W.prior_slope("total_breaches", "_rn", w),
        "crypto_trend_slope": W.prior_slope("crypto_breach_count", "_rn", w)}).drop("_rn")
    return out.withColumns({
        "crypto_momentum": F.col("crypto_breach_count_lag1") * F.col("crypto_breach_count_rising"),
        "hacking_x_financial": F.col("method_hacking") * F.col("sector_financial"),
        "crypto_slope_x_vol": F.col("crypto_trend_slope") * F.col("log_records_total_roll3_std")})


def high_share() -> tuple[Column, Column]:
    """The flagged share is above the segment's median share."""
    return F.median("crypto_fraction"), F.col("crypto_fraction") > F.col("_threshold")


def high_impact() -> tuple[Column, Column]:
    """The records affected reach the 75th percentile of the segment's years."""
    return F.percentile("total_records", 0.75), F.col("total_records") >= F.col("_threshold")


def with_label(yr: DataFrame, target: Callable = high_share) -> DataFrame:
    """label = 1 in the years of a segment that ``target`` (high_share or high_impact) marks."""
    threshold, reached = target()
    # One row per segment: the broadcast side is bounded by the segment count.
    j = yr.join(F.broadcast(yr.groupBy("segment").agg(threshold.alias("_threshold"))), "segment")
    return j.withColumn("label", reached.cast("int")).drop("_threshold")


def feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns other than the key, the label and ``exclude``, in order."""
    skip = set(KEY) | {"label"} | set(exclude)
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [f.name for f in df.schema.fields if f.name not in skip and f.dataType.simpleString() in numeric]


def screen(df: DataFrame, cols: Sequence[str], min_spread: float = MIN_SPREAD,
           max_corr: float = MAX_CORR) -> list[str]:
    """Columns kept by the spread filter and then by greedy correlation pruning.

    Two small actions return a name list: the spread row, and the pair table
    (one row per column pair, bounded by the schema).
    """
    kept = [r.feature for r in spread(df, list(cols), min_spread).collect() if r.kept]
    order = {c: i for i, c in enumerate(cols)}
    kept.sort(key=order.get)
    if len(kept) < 2:
        return kept
    pairs = pair_correlations(df, kept)
    worst = pairs.groupBy("feature_b").agg(F.max(F.abs("r")).alias("m"))
    dropped = {r.feature_b for r in worst.collect() if r.m is not None and r.m > max_corr}
    return [c for c in kept if c not in dropped]


def raw_matrix(incidents: DataFrame, segment: Column | None = None, target: Callable = high_share) -> DataFrame:
    """Unscreened yearly matrix with the label, from a canonical incident table."""
    seg = segment if segment is not None else F.lit("all")
    yr = yearly_aggregates(incidents.withColumn("segment", seg))
    return with_label(with_series_features(yr), target)


def written_copy(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back."""
    out = scratch_folder(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def screened_matrix(spark: SparkSession, base_dir: str, segment: Column | None = None,
                    target: Callable = high_share) -> tuple[DataFrame, list[str]]:
    """(matrix with key, label and kept features; kept feature names)."""
    m = written_copy(spark, raw_matrix(I.canonical_table(spark, base_dir), segment, target), "features")
    kept = screen(m, feature_columns(m, TARGET_COLUMNS))
    return m.select(*KEY, "label", *kept), kept


def incident_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per segment and year: label and the screened features."""
    return screened_matrix(spark, base_dir)[0]


def segment_feature_matrix(spark: SparkSession, base_dir: str, target: Callable = high_share) -> DataFrame:
    """One row per sector and year: label, by the sector's own threshold, and the screened features."""
    return screened_matrix(spark, base_dir, F.col("sector"), target)[0]


def latest_rows(matrix: DataFrame) -> DataFrame:
    """The most recent row of each segment."""
    best = matrix.groupBy("segment").agg(F.max_by(F.struct(*matrix.columns), "year").alias("row"))
    return best.select("row.*")


def latest_period_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector, the most recent row of the screened matrix: what a fitted model scores next."""
    return latest_rows(segment_feature_matrix(spark, base_dir))


def high_impact_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: records affected over all incidents, the 75th percentile of all years, and whether the year reaches it."""
    totals = I.canonical_table(spark, base_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.coalesce(F.sum("records_affected"), F.lit(0.0)).alias("total_records"))
    threshold, reached = high_impact()
    rows = totals.crossJoin(F.broadcast(totals.agg(threshold.alias("_threshold"))))  # a single row
    return rows.select("year", "n_incidents", "total_records", F.col("_threshold").alias("threshold"), reached.alias("high_impact"))


def label_correlations(m: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, r, abs_r): Pearson correlation of each feature with the label."""
    pairs = pair_correlations(m.withColumn("label", F.col("label").cast("double")), ["label", *cols])
    return (pairs.where(F.col("feature_a") == "label")
            .select(F.col("feature_b").alias("feature"), "n", "r", F.abs("r").alias("abs_r")))


def label_corr_topk(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` features most correlated with the label in absolute value."""
    m, kept = screened_matrix(spark, base_dir)
    c = label_correlations(m, kept).where(F.col("abs_r").isNotNull())
    return c.orderBy(F.desc("abs_r"), "feature").limit(k)


def class_feature_hist(spark: SparkSession, base_dir: str, top: int = 5, bins: int = 10) -> DataFrame:
    """Ten-bin class-conditional densities of the ``top`` features most correlated
    with the label.

    Per feature and class, bins span that class's own range of known values
    (as a per-class histogram does); density = count / (n_class * bin width),
    so each class's densities integrate to one.
    """
    m, kept = screened_matrix(spark, base_dir)
    best = [r.feature for r in label_correlations(m, kept).where(F.col("abs_r").isNotNull())
            .orderBy(F.desc("abs_r"), "feature").limit(top).collect()]
    if not best:
        return spark.createDataFrame([], "feature string, label int, bin int, bin_lo double, "
                                         "bin_hi double, n bigint, density double")
    long = m.select("label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in best])))
    long = long.where(F.col("v").isNotNull())
    stats = long.groupBy("feature", "label").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n_class"))
    # One row per (feature, class): bounded by the feature count.
    j = long.join(F.broadcast(stats), ["feature", "label"])
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(F.lit(1.0 / bins))
    lo = F.when(F.col("hi") > F.col("lo"), F.col("lo")).otherwise(F.col("lo") - 0.5)
    b = F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int")
    counts = j.groupBy("feature", "label", b.alias("bin"), lo.alias("_lo"), width.alias("_w"),
                       "n_class").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "feature", "label", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"), "n",
        (F.col("n") / (F.col("n_class") * F.col("_w"))).alias("density"))
