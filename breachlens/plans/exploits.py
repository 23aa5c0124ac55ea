"""Smart-contract exploits: yearly loss series, histograms, Pareto and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.functions.rules import EXPLOIT_ATTACK_METHODS, classify_method, exact_lookup
from breachlens.operators.gapfill import fill_gaps, period_spine, winsorize
from breachlens.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2004, 2026
LARGE_LOSS = 1_000_000


def exploits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "defi_exploits")


def exploit_method():
    """Exact attack-type lookup, then the generic method rules ('' when missing)."""
    attack = F.coalesce(F.col("attack_type"), F.lit(""))
    return F.coalesce(exact_lookup(attack, EXPLOIT_ATTACK_METHODS), classify_method(attack))


def exploit_attack_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method category of each exploit from its attack type."""
    return exploits(spark, base_dir).select("exploit_id", "attack_type",
                                            exploit_method().alias("method_category"))


def exploit_year_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: exploit counts, loss totals and maxima, distinct protocols, chains, types."""
    rows = exploits(spark, base_dir).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    loss = F.col("loss_usd_approx")
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_exploits"),
        F.coalesce(F.sum(loss), F.lit(0.0)).alias("total_loss"),
        F.coalesce(F.avg(loss), F.lit(0.0)).alias("mean_loss"),
        F.coalesce(F.log1p(F.max(loss)), F.lit(0.0)).alias("log_max_loss"),
        F.count_distinct("protocol").alias("n_protocols"),
        F.count_distinct("chain").alias("n_chains"),
        F.count_distinct("attack_type").alias("n_attack_types"),
        F.count_if(loss > LARGE_LOSS).alias("n_large"))
    return agg.select("year", "n_exploits", "total_loss", F.log1p("total_loss").alias("log_total_loss"),
                      "mean_loss", "log_max_loss", "n_protocols", "n_chains", "n_attack_types", "n_large")


def loss_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of ln(1 + loss) over exploits with a known loss.

    The range comes from one aggregate row fetched first (a single small
    action), then binning is a plain projection and count.
    """
    x = exploits(spark, base_dir).where(F.col("loss_usd_approx").isNotNull()).select(
        F.log1p("loss_usd_approx").alias("x"))
    lo, hi = x.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return x.select(F.lit(0).alias("bin"), F.lit(0.0).alias("bin_lo"), F.lit(0).cast("bigint").alias("n")).limit(0)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"), "n")


def yearly_loss(df: DataFrame) -> DataFrame:
    """Sum of known losses per year present; NULL when all losses are NULL."""
    return df.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("loss_usd_approx").alias("loss"))


def loss_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly loss on the full 2004-2026 spine, interior gaps interpolated, 2-year carry."""
    v = yearly_loss(exploits(spark, base_dir)).withColumn("year", F.col("year").cast("int"))
    spine = period_spine(spark, FIRST_YEAR, LAST_YEAR).join(v, "year", "left")
    filled = fill_gaps(spine.withColumn("filled", F.col("loss")), ["filled"], limit=2)
    return filled.select("year", "loss", "filled")


def loss_winsorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly loss clipped to its 2nd and 98th percentiles across years."""
    v = yearly_loss(exploits(spark, base_dir))
    return winsorize(v.withColumn("clipped", F.col("loss")), ["clipped"]).select("year", "loss", "clipped")


def attack_type_pareto(spark: SparkSession, base_dir: str, share: float = 0.8) -> DataFrame:
    """Attack types by frequency with cumulative share and the count covering ``share``.

    After the first aggregation there is one row per attack type, a bounded
    label domain, so the ordering window runs over a small table.
    """
    counts = (exploits(spark, base_dir).where(F.col("attack_type").isNotNull())
              .groupBy("attack_type").agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy(F.desc("n"), F.asc("attack_type"))
    ranked = counts.select(
        "attack_type", "n", F.row_number().over(order).cast("int").alias("rank"),
        (F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) /
         F.sum("n").over(Window.partitionBy())).alias("cum_share"))
    n80 = F.min(F.when(F.col("cum_share") >= share, F.col("rank"))).over(Window.partitionBy())
    return ranked.withColumn("n_for_80", n80.cast("int"))


def approx_loss_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 98th percentile of losses per chain.

    ``percentile_approx`` keeps a bounded sketch per chain in each task, so a
    hot chain costs no extra memory; rank error is at most 1/``accuracy``.
    """
    rows = exploits(spark, base_dir).where(F.col("loss_usd_approx").isNotNull())
    q = F.percentile_approx("loss_usd_approx", [0.25, 0.5, 0.75, 0.98], accuracy)
    agg = rows.groupBy("chain").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("chain", "n", *[F.col("q")[i].alias(n) for i, n in
                                      enumerate(["q25", "q50", "q75", "q98"])])
