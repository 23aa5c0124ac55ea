"""The canonical incident table: nine source feeds typed, classified, unioned and de-duplicated.

Every feed is projected onto the same nine columns (year, entity, sector_raw,
sector, method_raw, method_category, records_affected, is_crypto, source_id)
plus its position in the source order and its own row key, so "first" is
defined without relying on file or partition order.  The feeds are:

==========  ==================  ==========================================
source_id   table               notes
==========  ==================  ==========================================
IIB         breach_listings     story text feeds the crypto flag
HHS         health_notices      sector fixed to healthcare
DBN         breach_listings     sector and method text feed the crypto flag
DBEN        breach_listings     story text feeds the crypto flag
DF1         breach_listings     sector and method text feed the crypto flag
CSIS        incident_briefs     one incident per dated paragraph
CE          cyber_incidents     subtype lookup, keyword override, industry map
WA          state_notices       attack-type lookup, cause rules, industry map
DHL         defi_exploits       always crypto, sector fixed to financial
==========  ==================  ==========================================

One row is kept per (entity, year, method_category): the one from the
earliest source, then the smallest row key.  This is a single aggregation of
the minimum ``(source_priority, row_key, row_sub, payload)`` struct per key,
combined map-side, so a placeholder entity holding a large share of all rows
is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import (bound, date_parts, first_token, parse_magnitude, strip_ws,
                                        with_count, with_currency, with_once, year_from_text)
from breachlens.functions.rules import (METHOD_CATEGORIES, OVERRIDE_RULES, SECTOR_CATEGORIES,
                                        STATE_INDUSTRY_SECTORS, SUBTYPE_METHODS,
                                        classify_method, classify_sector, crypto_flag,
                                        exact_lookup, first_match, industry_sector)
from breachlens.operators.dedup import keep_first
from breachlens.plans import briefs as B
from breachlens.plans import events as E
from breachlens.plans import exploits as X
from breachlens.plans import listings as L
from breachlens.plans import notices as N
from breachlens.session import scratch_folder
from breachlens.sources.tables import table_state

SOURCES = ["IIB", "HHS", "DBN", "DBEN", "DF1", "CSIS", "CE", "WA", "DHL"]
FIRST_YEAR, LAST_YEAR = 2004, 2026
HHS_FIRST_YEAR = 2000
CANONICAL = ["year", "entity", "sector_raw", "sector", "method_raw", "method_category",
             "records_affected", "is_crypto", "source_id"]
ORDER = ["source_priority", "row_key", "row_sub"]
# Publishers whose crypto flag reads the story text; the others read sector and method.
STORY_FLAGGED = {"IIB", "DBEN"}


def _text(*cols: Column) -> Column:
    """Texts joined by single spaces, NULL parts left out."""
    return F.concat_ws(" ", *cols)


def _finish(df: DataFrame, source: str | Column, row_key: Column,
            row_sub: Column | None = None) -> DataFrame:
    """Canonical columns plus the source's position in the source order and the row key."""
    sid = F.lit(source) if isinstance(source, str) else source
    priority = F.array_position(F.array(*[F.lit(s) for s in SOURCES]), sid) - 1
    return df.select(
        F.col("year").cast("int").alias("year"), "entity", "sector_raw", "sector", "method_raw",
        "method_category", F.col("records_affected").cast("double").alias("records_affected"),
        F.coalesce(F.col("is_crypto"), F.lit(False)).alias("is_crypto"),
        sid.alias("source_id"), priority.cast("int").alias("source_priority"),
        row_key.cast("bigint").alias("row_key"),
        (row_sub if row_sub is not None else F.lit(0)).cast("int").alias("row_sub"))


def listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four publishers' usable listings in canonical form, one per listing id."""
    df = L.usable(L.distinct_listings(L.listings(spark, base_dir)))
    df = with_count(df, "records_lost", "records_affected")
    entity = strip_ws(F.col("organisation"))
    story_flag = crypto_flag(_text(entity, F.col("story")))
    coded_flag = crypto_flag(_text(entity, F.col("sector"), F.col("method")))
    typed = df.select(
        "listing_id", "source_id", F.col("y").alias("year"), entity.alias("entity"),
        F.col("sector").alias("sector_raw"), classify_sector(F.col("sector")).alias("sector"),
        F.col("method").alias("method_raw"), classify_method(F.col("method")).alias("method_category"),
        "records_affected",
        F.when(F.col("source_id").isin(*STORY_FLAGGED), story_flag).otherwise(coded_flag)
        .alias("is_crypto"))
    # One pass over the listings: the publisher code is data, not a separate scan.
    return _finish(typed.where(F.col("source_id").isin(*L.PUBLISHERS)), F.col("source_id"),
                   F.col("listing_id"))


def health_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health notices with a readable breach date in 2000 or later."""
    y, _ = date_parts(F.col("date_of_breach"))
    df = with_once(N.health_notices(spark, base_dir), "year", y).where(F.col("year") >= HHS_FIRST_YEAR)
    df = with_count(df, "individuals_affected", "records_affected")
    entity = strip_ws(F.col("name_of_covered_entity"))
    typed = df.select(
        "notice_id", "year", entity.alias("entity"), F.lit("healthcare").alias("sector_raw"),
        F.lit("healthcare").alias("sector"), F.col("type_of_breach").alias("method_raw"),
        N.health_method(F.col("type_of_breach")).alias("method_category"), "records_affected",
        crypto_flag(_text(entity, F.col("summary"))).alias("is_crypto"))
    return _finish(typed, "HHS", F.col("notice_id"))


def brief_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incident per dated brief paragraph (2006-2026); the loss is the dollar amount."""
    paras = with_currency(B.paragraphs(B.briefs(spark, base_dir)), "text", "records_affected")
    raw = paras.select("brief_id", "para_no", "year", F.col("label").alias("entity"), "text",
                       "records_affected",
                       B.paragraph_sector(F.col("text")).alias("sector_raw"),
                       B.paragraph_method(F.col("text")).alias("method_raw"))
    typed = raw.select(
        "brief_id", "para_no", "year", "entity", "sector_raw",
        classify_sector(F.col("sector_raw")).alias("sector"), "method_raw",
        classify_method(F.col("method_raw")).alias("method_category"), "records_affected",
        crypto_flag(F.col("text")).alias("is_crypto"))
    return _finish(typed, "CSIS", F.col("brief_id"), F.col("para_no"))


def event_method(df: DataFrame) -> Column:
    """Keyword override from subtype, motive and description; else the first
    subtype token looked up exactly; else the method rules on that token."""
    base = bound(first_token(F.col("event_subtype")),
                 lambda token: F.coalesce(exact_lookup(token, SUBTYPE_METHODS), classify_method(token)))
    return F.coalesce(first_match(E.override_text(df), OVERRIDE_RULES, None, lowered=True), base)


def event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-database incidents with a readable year in 2004-2026."""
    df = E.incidents(spark, base_dir).withColumn("year", year_from_text(F.col("year")))
    df = df.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    entity = strip_ws(F.col("organization"))
    typed = df.select(
        "incident_id", "year", entity.alias("entity"), F.col("industry").alias("sector_raw"),
        industry_sector(F.col("industry")).alias("sector"),
        F.col("event_subtype").alias("method_raw"), event_method(df).alias("method_category"),
        parse_magnitude(F.col("magnitude")).alias("records_affected"),
        crypto_flag(_text(entity, F.col("description"))).alias("is_crypto"))
    return _finish(typed, "CE", F.col("incident_id"))


def state_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """State notices with a readable year in 2004-2026; residents affected as records."""
    df = N.state_notices(spark, base_dir).withColumn("year", year_from_text(F.col("year")))
    df = df.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    entity = strip_ws(F.col("name"))
    industry = F.col("industry_type")
    typed = df.select(
        "notice_id", "year", entity.alias("entity"), industry.alias("sector_raw"),
        F.coalesce(exact_lookup(industry, STATE_INDUSTRY_SECTORS), classify_sector(industry))
        .alias("sector"),
        N.method_text().alias("method_raw"), N.state_method_category().alias("method_category"),
        F.col("residents_affected").alias("records_affected"),
        crypto_flag(entity).alias("is_crypto"))
    return _finish(typed, "WA", F.col("notice_id"))


def exploit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smart-contract exploits with a year in 2004-2026; the loss is the record measure."""
    df = X.exploits(spark, base_dir).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    typed = df.select(
        "exploit_id", "year", strip_ws(F.coalesce(F.col("protocol"), F.lit(""))).alias("entity"),
        F.lit("defi").alias("sector_raw"), F.lit("financial").alias("sector"),
        F.coalesce(F.col("attack_type"), F.lit("")).alias("method_raw"),
        X.exploit_method().alias("method_category"),
        F.col("loss_usd_approx").alias("records_affected"), F.lit(True).alias("is_crypto"))
    return _finish(typed, "DHL", F.col("exploit_id"))


def source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine feeds in canonical form, in source order, before de-duplication."""
    parts = [listing_rows(spark, base_dir), health_rows(spark, base_dir),
             brief_rows(spark, base_dir), event_rows(spark, base_dir),
             state_rows(spark, base_dir), exploit_rows(spark, base_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


#: Names that stand for an unknown victim, in lower case.
UNKNOWN_VICTIMS = ("", "undisclosed organization", "undisclosed", "unknown", "n/a", "nan")


def known_victim(entity: Column) -> Column:
    """Whether a name tells who the victim is."""
    return ~F.lower(F.trim(F.coalesce(entity, F.lit("")))).isin(*UNKNOWN_VICTIMS)


def own_key() -> Column:
    """A key of its own for every incident whose victim is unknown; NULL for the others."""
    return F.when(~known_victim(F.col("entity")), F.concat_ws("/", "source_id", "row_key", "row_sub"))


def dedup_incidents(rows: DataFrame) -> DataFrame:
    """One row per (entity, year, method_category): earliest source, then smallest row key.

    Incidents whose victim is unknown are all kept: a placeholder name says
    nothing about two incidents being the same.
    """
    keep = [c for c in CANONICAL if c not in ("entity", "year", "method_category")]
    best = keep_first(rows.withColumn("_own", own_key()), ["entity", "year", "method_category", "_own"], ORDER,
                      keep=keep + ["row_key", "row_sub"])
    return best.select(*CANONICAL, "row_key", "row_sub")


def canonical_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated canonical incident table as a lazy plan."""
    return dedup_incidents(source_rows(spark, base_dir))


# Canonical tables written by this Spark application, by (application, state of the tables).
_WRITTEN: dict[tuple[str, int], str] = {}


def canonical_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical table, written once per Spark application for the same files.

    Jobs that aggregate the canonical table read this written copy instead of
    re-running the nine-feed union; the copy also cuts the union's lineage, so
    a lost executor does not recompute it.
    """
    key = (spark.sparkContext.applicationId, table_state(spark, base_dir))
    path = _WRITTEN.get(key)
    if path is None:
        path = scratch_folder(spark, "incidents")
        canonical_incidents(spark, base_dir).write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def unified_incidents(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The canonical incident table, written and read back.

    With ``output_dir`` the table is written there; otherwise it is the
    application's written copy (see :func:`canonical_table`).
    """
    if output_dir is None:
        return canonical_table(spark, base_dir)
    canonical_incidents(spark, base_dir).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def _rule_rows(spark: SparkSession, base_dir: str, sources: list[str]) -> DataFrame:
    return source_rows(spark, base_dir).where(F.col("source_id").isin(*sources))


def incident_method_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw method text of each incident from the rule-classified feeds and its
    category by the ordered 42-rule list (first match wins, no match ``other``)."""
    rows = _rule_rows(spark, base_dir, ["IIB", "DBN", "DBEN", "DF1", "CSIS", "CE", "WA"])
    return rows.select("source_id", "row_key", "row_sub", "method_raw",
                       classify_method(F.col("method_raw")).alias("rule_category"),
                       "method_category")


def incident_sector_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sector text of each incident and its category by the ordered 22-rule list."""
    rows = _rule_rows(spark, base_dir, ["IIB", "DBN", "DBEN", "DF1", "CSIS", "CE"])
    return rows.select("source_id", "row_key", "row_sub", "sector_raw",
                       classify_sector(F.col("sector_raw")).alias("rule_category"), "sector")


def crypto_keyword_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crypto flag of each incident of the text-flagged feeds (53 keywords, any case)."""
    rows = _rule_rows(spark, base_dir, ["IIB", "HHS", "DBN", "DBEN", "DF1", "CSIS", "CE", "WA"])
    return rows.select("source_id", "row_key", "row_sub", "entity", "is_crypto")


def distinct_of(value: Column, values: list[str]) -> Column:
    """How many distinct values a group has, out of at most 63 known ones; others count as one.

    One bit for each value needs a single number for a group, where COUNT
    DISTINCT copies every row for each column that it counts.
    """
    place = F.pmod(F.array_position(F.array(*[F.lit(v) for v in values]), value) - 1, F.lit(64)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    return F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).cast("long")


FLAGGED_METHODS = ["hacking", "phishing", "insider", "malware", "smart_contract_exploit"]


def flagged_subset(df: DataFrame, group: list[str]) -> DataFrame:
    """Per group: distinct methods and sectors, log records and method shares of the
    crypto-flagged incidents.

    Groups without flagged incidents get 0 everywhere.  In a group with flagged
    incidents a method share is NULL when no flagged incident has that method,
    and the smart-contract share of all incidents is NULL when there is none.
    """
    flag = F.col("is_crypto")
    m = F.col("method_category")
    n_flag = F.count_if(flag)
    aggs = [
        F.count(F.lit(1)).alias("_n"), n_flag.alias("_nf"),
        distinct_of(F.when(flag, m), METHOD_CATEGORIES).alias("crypto_unique_methods"),
        distinct_of(F.when(flag, F.col("sector")), SECTOR_CATEGORIES).alias("crypto_unique_sectors"),
        F.log1p(F.coalesce(F.sum(F.when(flag, F.col("records_affected"))), F.lit(0.0)))
        .alias("crypto_log_records"),
        *[F.count_if(flag & (m == v)).alias(f"_f_{v}") for v in FLAGGED_METHODS],
        F.count_if(m == "smart_contract_exploit").alias("_sc_all")]
    g = df.groupBy(*group).agg(*aggs)
    shares = {}
    for v in FLAGGED_METHODS:
        c = F.col(f"_f_{v}")
        shares[f"crypto_pct_{v}"] = (F.when(F.col("_nf") == 0, F.lit(0.0))
                                     .when(c > 0, c / F.col("_nf")))
    return g.select(
        *group, "crypto_unique_methods", "crypto_unique_sectors", "crypto_log_records",
        *[e.alias(k) for k, e in shares.items()],
        F.col("_f_smart_contract_exploit").alias("crypto_smart_contract_count"),
        F.when(F.col("_sc_all") > 0, F.col("_sc_all") / F.col("_n")).alias("smart_contract_frac_all"))


def flagged_subset_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, distinct methods and sectors, records and method shares within
    crypto-flagged canonical incidents."""
    return flagged_subset(canonical_table(spark, base_dir), ["year"])


def share_pivot(df: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the share of incidents in every method and every sector category.

    The category lists are fixed, so the schema does not depend on the data and
    no extra job runs to find the pivot values.
    """
    n = F.count(F.lit(1))
    aggs = ([(F.count_if(F.col("sector") == v) / n).alias(f"sector_{v}") for v in SECTOR_CATEGORIES] +
            [(F.count_if(F.col("method_category") == v) / n).alias(f"method_{v}")
             for v in METHOD_CATEGORIES])
    return df.groupBy(*group).agg(*aggs)


def method_share_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, share of canonical incidents in each method and each sector category."""
    return share_pivot(canonical_table(spark, base_dir), ["year"])


def flag_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: total, crypto-flagged and other canonical incidents and the flagged percent."""
    g = canonical_table(spark, base_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_crypto").alias("flagged"))
    return g.select("year", "total", "flagged", (F.col("total") - F.col("flagged")).alias("other"),
                    F.round(100.0 * F.col("flagged") / F.col("total"), 2).alias("flagged_pct"))


def records_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flag: incidents, those with a known number of records, and its minimum, quartiles and maximum.

    Quartiles are known values whose rank is right to within a ten-thousandth of the rows.
    """
    value = F.col("records_affected")
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], 10_000)
    g = canonical_table(spark, base_dir).groupBy("is_crypto").agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("n_known"), F.min(value).alias("lowest"), quartiles.alias("q"),
        F.max(value).alias("highest"))
    return g.select("is_crypto", "n", "n_known", "lowest", *[F.col("q")[i].alias(f"q{25 * (i + 1)}") for i in range(3)], "highest")


def source_summary(rows: DataFrame) -> DataFrame:
    """Per source of canonical rows: those read, those kept by de-duplication, and flags and years of the kept ones.

    One pass: every group of duplicates counts its rows of each source and names its first row.
    """
    first = F.min(F.struct(*ORDER, "source_id", "is_crypto")).alias("first")
    groups = rows.groupBy("entity", "year", "method_category", own_key().alias("_own")).agg(
        first, *[F.count_if(F.col("source_id") == s).alias(s) for s in SOURCES])
    parts = groups.select("year", "first.is_crypto", F.inline(F.array(*[F.struct(
        F.lit(s).alias("source_id"), F.col(s).alias("n"), (F.col("first.source_id") == s).alias("won")) for s in SOURCES])))
    kept_year = F.when(F.col("won"), F.col("year"))
    return parts.where("n > 0").groupBy("source_id").agg(
        F.sum("n").alias("rows_read"), F.count_if("won").alias("kept"), F.count_if(F.col("won") & F.col("is_crypto")).alias("flagged"),
        F.min(kept_year).alias("min_year"), F.max(kept_year).alias("max_year"))


def incident_source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: canonical rows read, rows kept by de-duplication, flagged rows kept,
    and the year range kept; sources that lose every row still appear."""
    return source_summary(source_rows(spark, base_dir))
