"""Health-regulator and state attorney-general breach notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.functions.parse import DIGITS_PATTERN, date_parts, strip_ws
from breachlens.functions.rules import (HEALTH_METHOD_RULES, LARGE_RANGE_MARKS,
                                        NOTICE_INDUSTRY_SHARES, STATE_ATTACK_METHODS,
                                        classify_method, contains_any, exact_lookup,
                                        first_match)
from breachlens.operators import windows as W
from breachlens.sources.tables import read_table

STATE_FIRST_YEAR, LAST_YEAR = 2016, 2026


def health_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "health_notices")


def state_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_notices")


def health_method(type_of_breach):
    return first_match(type_of_breach, HEALTH_METHOD_RULES, "other")


def health_breach_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method category of each health notice from its breach type (first rule wins)."""
    return health_notices(spark, base_dir).select(
        "notice_id", health_method(F.col("type_of_breach")).alias("method_category"))


def breach_date_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of each health notice's breach date; unreadable or pre-2000 dropped."""
    y, m = date_parts(F.col("date_of_breach"))
    df = health_notices(spark, base_dir).select("notice_id", y.alias("year"), m.alias("month"))
    return df.where(F.col("year") >= 2000)


def method_text():
    atk = F.col("cyberattack_type")
    return F.when(atk.isNull() | (atk == ""), F.col("data_breach_cause")).otherwise(atk)


def notice_method_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method text of each state notice: the attack type when given, else the cause."""
    return state_notices(spark, base_dir).select("notice_id", method_text().alias("method_text"))


def state_method_category():
    """Attack-type lookup; else cause rules where theft overrides unauthorized; else keywords."""
    cause = F.lower(F.col("data_breach_cause"))
    by_cause = (F.when(cause.contains("theft"), F.lit("lost_device"))
                .when(cause.contains("unauthorized"), F.lit("unauthorized_access")))
    return F.coalesce(exact_lookup(F.col("cyberattack_type"), STATE_ATTACK_METHODS), by_cause,
                      classify_method(method_text()))


def notice_method_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method category of each state notice."""
    return state_notices(spark, base_dir).select(
        "notice_id", method_text().alias("method_raw"), state_method_category().alias("method_category"))


def _state_years(df: DataFrame, trim: bool) -> DataFrame:
    text = strip_ws(F.col("year")) if trim else F.col("year")
    y = F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))
    return df.withColumn("y", y).where(F.col("y").between(STATE_FIRST_YEAR, LAST_YEAR))


def notice_industry_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, share of state notices in each industry type."""
    rows = _state_years(state_notices(spark, base_dir), trim=True)
    agg = rows.groupBy(F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("n_notices"),
        *[F.count_if(F.col("industry_type") == v).alias(f"_{c}") for v, c in NOTICE_INDUSTRY_SHARES])
    return agg.select("year", "n_notices",
                      *[(F.col(f"_{c}") / F.col("n_notices")).alias(c) for _, c in NOTICE_INDUSTRY_SHARES])


def notice_external_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly outside series from state notices, carried one present year forward.

    Totals, median days to identify and of exposure, the ransomware share of
    cyberattacks, finance, health and large-breach shares, and growth.
    """
    rows = _state_years(state_notices(spark, base_dir), trim=False)
    cyber = F.col("data_breach_cause") == "Cyberattack"
    large = contains_any(F.col("residents_affected_range"), LARGE_RANGE_MARKS)
    agg = rows.groupBy(F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        F.median("days_to_identify").alias("days_to_identify"),
        F.median("days_of_exposure").alias("days_exposure"),
        F.count_if(cyber).alias("_cyber"),
        F.count_if(cyber & (F.col("cyberattack_type") == "Ransomware")).alias("_ransom"),
        F.count_if(F.col("industry_type") == "Finance").alias("_fin"),
        F.count_if(F.col("industry_type") == "Health").alias("_health"),
        F.count_if(large).alias("_large"))
    # One row per year from here on: the window spans a table bounded by the calendar.
    w = Window.orderBy("year")
    vals = agg.select(
        "year", "total", "days_to_identify", "days_exposure",
        F.when(F.col("_cyber") > 0, F.col("_ransom") / F.col("_cyber")).otherwise(F.lit(0.0))
        .alias("ransomware_frac"),
        (F.col("_fin") / F.col("total")).alias("finance_frac"),
        (F.col("_health") / F.col("total")).alias("health_frac"),
        (F.col("_large") / F.col("total")).alias("large_frac"),
        W.growth("total", w).alias("yoy_growth"))
    cols = ["total", "days_to_identify", "days_exposure", "ransomware_frac", "finance_frac",
            "health_frac", "large_frac", "yoy_growth"]
    return vals.select("year", *[F.lag(c, 1).over(w).alias(f"{c}_lag1") for c in cols])
