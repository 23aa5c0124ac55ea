"""Outside panels: country workforce measures, daily market data, country macro indicators.

Each panel is reduced to one row per year; year-on-year changes then run over
that yearly table, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.functions.parse import date_parts
from breachlens.functions.rules import LARGE_ECONOMIES
from breachlens.operators import windows as W
from breachlens.operators.screen import (correlation_prune, correlations, median_impute_long,
                                         spread, standardize_long, to_long)
from breachlens.sources.tables import read_table

# Workforce measure columns, in table order (correlation pruning follows this order).
WORKFORCE_MEASURES = [
    "ai_investment_busd", "automation_rate_pct", "employment_rate_pct", "average_salary_usd",
    "productivity_index", "reskilling_investment_musd", "ai_policy_index", "job_displacement_m",
    "job_creation_m", "ai_readiness_score",
]
# Macro indicator columns and the names of their yearly medians.
MACRO_INDICATORS = [
    ("gdp_growth_pct", "gdp_growth"),
    ("unemployment_rate_pct", "unemployment"),
    ("inflation_cpi_pct", "inflation_cpi"),
    ("gdp_per_capita_usd", "gdp_per_capita"),
    ("public_debt_pct_gdp", "public_debt"),
    ("real_interest_rate_pct", "interest_rate"),
    ("current_account_pct_gdp", "current_account"),
]
MARKET_FIRST_YEAR = 2004
TRAIN_BEFORE = 2020


def workforce(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workforce_panel")


def workforce_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year over all countries: workforce means, investment spread, and deltas."""
    means = [("automation_rate_pct", "automation_rate"), ("ai_policy_index", "ai_policy_index"),
             ("job_displacement_m", "job_displacement"), ("job_creation_m", "job_creation"),
             ("ai_readiness_score", "ai_readiness"), ("productivity_index", "productivity_index"),
             ("reskilling_investment_musd", "reskilling_investment")]
    per_year = workforce(spark, base_dir).groupBy("year").agg(
        F.avg("ai_investment_busd").alias("ai_investment_mean"),
        F.stddev_samp("ai_investment_busd").alias("ai_investment_std"),
        *[F.avg(c).alias(n) for c, n in means])
    w = Window.orderBy("year")
    deltas = ["ai_investment_mean", "automation_rate", "job_displacement", "ai_readiness"]
    return per_year.withColumns({f"{c}_delta": W.diff_zero_start(c, w) for c in deltas})


def market_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year from 2004: volatility, risk, sentiment and return summaries with changes."""
    days = read_table(spark, base_dir, "market_days").dropDuplicates()
    y, _ = date_parts(F.col("trade_date"), named=False)
    days = days.withColumn("year", y).where(F.col("year") >= MARKET_FIRST_YEAR)
    per_year = days.groupBy("year").agg(
        F.avg("vix_close").alias("vix_mean"), F.max("vix_close").alias("vix_max"),
        F.stddev_samp("vix_close").alias("vix_std"),
        F.avg("geopolitical_risk_score").alias("geo_risk_mean"),
        F.max("geopolitical_risk_score").alias("geo_risk_max"),
        F.avg("sentiment_score").alias("sentiment_mean"),
        F.stddev_samp("sentiment_score").alias("sentiment_std"),
        F.avg("daily_return_pct").alias("market_return_mean"),
        F.avg("volatility_range").alias("market_volatility"),
        F.sum("federal_rate_change_flag").cast("bigint").alias("fed_rate_changes"),
        F.sum("economic_news_flag").cast("bigint").alias("economic_news_days"))
    w = Window.orderBy("year")
    return per_year.withColumns({
        "vix_yoy_change": W.diff_zero_start("vix_mean", w),
        "geo_risk_yoy_change": W.diff_zero_start("geo_risk_mean", w),
        "sentiment_yoy_change": W.diff_zero_start("sentiment_mean", w)})


def macro_stress_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: medians over the large economies, deltas and a min-max stress index."""
    rows = read_table(spark, base_dir, "macro_indicators").where(F.col("country_name").isin(LARGE_ECONOMIES))
    per_year = rows.groupBy("year").agg(*[F.median(c).alias(n) for c, n in MACRO_INDICATORS])
    w = Window.orderBy("year")
    out = per_year.withColumns({
        "gdp_growth_delta": W.diff_zero_start("gdp_growth", w),
        "inflation_delta": W.diff_zero_start("inflation_cpi", w),
        "unemployment_delta": W.diff_zero_start("unemployment", w)})
    everything = Window.partitionBy()

    def norm(x):
        lo, hi = F.min(x).over(everything), F.max(x).over(everything)
        return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))

    stress = (norm(F.col("unemployment")) + norm(F.abs(F.col("inflation_cpi"))) +
              norm(-F.col("gdp_growth"))) / 3.0
    return out.withColumn("stress", stress)


def train_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro indicators in long form with NULLs filled by the pre-2020 training median."""
    rows = read_table(spark, base_dir, "macro_indicators")
    long = to_long(rows, ["country_name", "year"], [c for c, _ in MACRO_INDICATORS], "indicator")
    filled = median_impute_long(long, F.col("year") < TRAIN_BEFORE, "indicator")
    return filled.select("country_name", "year", "indicator", "value", "imputed")


def spread_filter(spark: SparkSession, base_dir: str, threshold: float = 0.10) -> DataFrame:
    """Workforce measures with sample standard deviation above ``threshold``."""
    return spread(workforce(spark, base_dir), WORKFORCE_MEASURES, threshold)


def corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of every pair of workforce measures (45 pairs)."""
    return correlations(workforce(spark, base_dir), WORKFORCE_MEASURES)


def corr_prune(spark: SparkSession, base_dir: str, threshold: float = 0.90) -> DataFrame:
    """Greedy removal of workforce measures correlated above ``threshold`` with an earlier one."""
    return correlation_prune(workforce(spark, base_dir), WORKFORCE_MEASURES, threshold)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workforce measures as z-scores (population standard deviation), in long form."""
    long = to_long(workforce(spark, base_dir), ["country", "year"], WORKFORCE_MEASURES)
    return standardize_long(long).select("country", "year", "feature", "z")
