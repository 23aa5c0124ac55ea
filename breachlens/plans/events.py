"""Event-database incidents: typed fields, keyword flags, profiles and yearly series.

The event database has one row per reported incident with a typed year text,
a victim organisation (skewed: one placeholder name holds a tenth of rows), a
country (one dominant), coded labels and free text.  Per-country yearly
series count distinct incidents per (country, year) and then apply leak-safe
windows partitioned by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.functions.parse import first_token, parse_magnitude as magnitude_value
from breachlens.functions.parse import year_from_text
from breachlens.functions.rules import DESCRIPTION_CRYPTO_WORDS, OVERRIDE_RULES
from breachlens.functions.rules import contains_any, first_match, industry_sector
from breachlens.operators import windows as W
from breachlens.sources.tables import read_table

MIN_YEAR, MAX_YEAR = 2004, 2026
OUTSIDE_FIRST_YEAR = 2014


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cyber_incidents")


def description_mentions_crypto(df: DataFrame):
    return contains_any(F.col("description"), DESCRIPTION_CRYPTO_WORDS)


def parse_year_tolerant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed year text of each incident as an integer year, and whether it is in range."""
    y = year_from_text(F.col("year"))
    return incidents(spark, base_dir).select(
        "incident_id", y.alias("year"),
        F.coalesce(y.between(MIN_YEAR, MAX_YEAR), F.lit(False)).alias("in_range"))


def parse_magnitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """First number and unit word of each incident's magnitude text."""
    return incidents(spark, base_dir).select(
        "incident_id", magnitude_value(F.col("magnitude")).alias("magnitude_value"))


def subtype_first_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """First listed event subtype of each incident (case kept), for exact lookups."""
    return incidents(spark, base_dir).select(
        "incident_id", first_token(F.col("event_subtype")).alias("subtype_token"))


def subtype_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct first subtype tokens with their row counts: the lookup's domain."""
    tokens = incidents(spark, base_dir).select(
        first_token(F.col("event_subtype")).alias("subtype_token"))
    return (tokens.where(F.col("subtype_token").isNotNull())
            .groupBy("subtype_token").agg(F.count(F.lit(1)).alias("n")))


def incident_crypto_mention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each incident description mentions one of the twelve crypto words."""
    df = incidents(spark, base_dir)
    return df.select("incident_id", description_mentions_crypto(df).alias("crypto"))


def override_text(df: DataFrame):
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("event_subtype", "motive", "description")]
    return F.lower(F.concat_ws(" ", *parts))


def incident_method_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-signal method named in subtype, motive or description; NULL if none."""
    df = incidents(spark, base_dir)
    return df.select("incident_id",
                     first_match(override_text(df), OVERRIDE_RULES, None, lowered=True)
                     .alias("override"))


def top_industry_counts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent industry labels as given, ties by label."""
    counts = (incidents(spark, base_dir).where(F.col("industry").isNotNull())
              .groupBy("industry").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("industry")).limit(n)
    # The window below runs over the n kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("industry")))
    return top.select("industry", "n", rank.alias("rank"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the event database, in one pass."""
    df = incidents(spark, base_dir)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot("_rows", df.columns, "column_name", "n_null")
    return long.select("column_name", F.col("_rows").alias("n_rows"), "n_null",
                       (F.col("n_null") / F.col("_rows")).alias("null_rate"))


def approx_distinct_organizations(spark: SparkSession, base_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct victim organisations per country and year (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so a dominant country or a
    placeholder organisation adds no memory; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    df = incidents(spark, base_dir).withColumn("y", year_from_text(F.col("year")))
    rows = df.where(F.col("y").between(MIN_YEAR, MAX_YEAR) & F.col("country").isNotNull())
    return rows.groupBy("country", F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("organization", rsd).alias("n_orgs_approx"))


# Per-country yearly series -------------------------------------------------

def country_year_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """s = incidents per present (country, year), with the crypto count.

    Incident ids are unique, so rows are counted and nothing is shuffled by id.
    """
    df = incidents(spark, base_dir)
    rows = df.withColumn("y", year_from_text(F.col("year")))
    rows = rows.where(F.col("y").between(MIN_YEAR, MAX_YEAR) & F.col("country").isNotNull())
    return rows.groupBy("country", F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("s"),
        F.sum(description_mentions_crypto(rows).cast("int")).cast("bigint").alias("crypto_count"))


def _series(spark, base_dir):
    s = country_year_series(spark, base_dir).drop("crypto_count")
    return s, W.series_window(["country"])


def incident_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly incident counts per country with their values 1-3 present years back."""
    s, w = _series(spark, base_dir)
    return s.select("country", "year", "s",
                    *[W.lag_of("s", k, w).alias(f"lag{k}") for k in (1, 2, 3)])


def rolling_mean_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means of the yearly count over the 2 and 3 previous present years."""
    s, w = _series(spark, base_dir)
    return s.select("country", "year", "s", W.prior_mean("s", 2, w).alias("roll2"),
                    W.prior_mean("s", 3, w).alias("roll3"))


def rolling_std_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of the yearly count over the 3 previous present years."""
    s, w = _series(spark, base_dir)
    return s.select("country", "year", "s", W.prior_std("s", 3, w).alias("roll3_std"))


def delta_rising(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the yearly count against the previous present year, and whether it rose."""
    s, w = _series(spark, base_dir)
    d = W.delta("s", w)
    return s.select("country", "year", "s", d.alias("delta"), W.rising(d).alias("rising"))


def cumulative_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of incidents per country up to and including each year."""
    s, w = _series(spark, base_dir)
    return s.select("country", "year", "s", W.running_sum("s", w).cast("bigint").alias("cumulative"))


def trend_slope_prior(spark: SparkSession, base_dir: str, width: int = 3) -> DataFrame:
    """Least-squares slope of the yearly count over the previous ``width - 1`` present years."""
    s, w = _series(spark, base_dir)
    s = s.withColumn("_x", F.row_number().over(w))
    return s.select("country", "year", "s", W.prior_slope("s", "_x", w, width).alias("slope"))


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative growth of the yearly count against the previous present year."""
    s, w = _series(spark, base_dir)
    return s.select("country", "year", "s", W.growth("s", w).alias("growth"))


def label_median_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label 1 where a country-year's crypto share is above the country's median share."""
    s = country_year_series(spark, base_dir).withColumnRenamed("s", "n")
    s = s.withColumn("frac", F.col("crypto_count") / F.col("n"))
    med = F.median("frac").over(Window.partitionBy("country"))
    return s.select("country", "year", "n", "crypto_count", "frac",
                    (F.col("frac") > med).cast("int").alias("label"))


def top_quartile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    s = country_year_series(spark, base_dir).select("country", "year", F.col("s").alias("n"))
    q75 = F.percentile("n", 0.75).over(Window.partitionBy("country"))
    s = s.withColumn("q75", q75)
    return s.withColumn("label", (F.col("n") >= F.col("q75")).cast("int"))


def label_top_quartile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label 1 where a country-year's incident count reaches the country's 75th percentile."""
    return top_quartile_labels(spark, base_dir)


def walk_forward_folds(spark: SparkSession, base_dir: str, min_train: int = 5) -> DataFrame:
    """Expanding-window folds per country: test year i trains on all earlier years.

    The first ``min_train`` years only train.  A fold whose training labels are
    all equal is marked skipped.
    """
    lab = top_quartile_labels(spark, base_dir)
    w = W.series_window(["country"])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    folds = lab.select(
        "country", (F.row_number().over(w) - 1).cast("int").alias("fold"),
        F.col("year").alias("test_year"),
        F.coalesce(F.sum("label").over(before), F.lit(0)).cast("int").alias("n_pos"))
    folds = folds.where(F.col("fold") >= min_train).withColumn("n_train", F.col("fold"))
    return folds.select("country", "fold", "test_year", "n_train", "n_pos",
                        ((F.col("n_pos") == 0) | (F.col("n_pos") == F.col("n_train"))).alias("skipped"))


def incident_event_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly outside series from the event database, shifted one present year.

    Totals and shares of crypto-mentioning, nation-state, financially motivated,
    exploitive and ransomware incidents, and year-on-year growth; each year
    carries the previous present year's values, so a model for year t only
    sees year t-1.
    """
    df = incidents(spark, base_dir).withColumn("y", year_from_text(F.col("year")))
    rows = df.where(F.col("y").between(OUTSIDE_FIRST_YEAR, MAX_YEAR))
    per_year = rows.groupBy(F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(description_mentions_crypto(rows)).alias("crypto_count"),
        F.count_if(F.col("actor_type") == "Nation-State").alias("_nation"),
        F.count_if(F.col("motive") == "Financial").alias("_fin"),
        F.count_if(F.col("event_type") == "Exploitive").alias("_expl"),
        F.count_if(F.coalesce(F.lower("original_method").contains("ransom"), F.lit(False)))
        .alias("_ransom"))
    # At most one row per year from here on: the window spans a bounded table.
    w = Window.orderBy("year")
    vals = per_year.select(
        "year", "total", "crypto_count",
        (F.col("crypto_count") / F.col("total")).alias("crypto_frac"),
        (F.col("_nation") / F.col("total")).alias("nation_state_frac"),
        (F.col("_fin") / F.col("total")).alias("financial_frac"),
        (F.col("_expl") / F.col("total")).alias("exploitive_frac"),
        (F.col("_ransom") / F.col("total")).alias("ransomware_frac"),
        W.growth("total", w).alias("yoy_growth"))
    cols = ["total", "crypto_count", "crypto_frac", "nation_state_frac", "financial_frac",
            "exploitive_frac", "ransomware_frac", "yoy_growth"]
    return vals.select("year", *[F.lag(c, 1).over(w).alias(f"{c}_lag1") for c in cols])


def incident_industry_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector of each incident from its industry label: exact, contained, then keywords."""
    return incidents(spark, base_dir).select(
        "incident_id", "industry", industry_sector(F.col("industry")).alias("sector"))
