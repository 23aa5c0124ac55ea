"""Breach records from publishers' exports: one slim typed row for each source record.

Eight sources deliver an export each.  :func:`load_exports` reads them as CSV, one
after the other, so that a missing or broken export costs only its own records:
the others load, and a status table says what became of each source.
:func:`source_records` gives the same rows from the Parquet tables.

An export needs its id, victim and year columns.  A missing count column gives
NULL counts.  Blank and NULL fields are the same, and exact copies of a row count
once; only a hash of the row is shuffled to find them, never its long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from breachlens.functions.parse import (blank_to_null, count_from_text, count_text, date_parts, parse_magnitude, strip_ws,
                                        to_double, year_from_text)
from breachlens.session import scratch_folder
from breachlens.sources.tables import missing_columns, optional_column, read_csv_text, read_table

FIRST_YEAR, LAST_YEAR = 2004, 2026
SCHEMA = "source_id string, record_id long, year int, entity string, records double"
STATUS = "source_id string, status string, rows_read long, rows_kept long, reason string"


@dataclass(frozen=True)
class Layout:
    """Columns of a feed, and how its year and its count are written."""
    table: str
    key: str
    entity: str
    records: str
    count: str = "number"
    year: str = "year"


LISTINGS = Layout("breach_listings", "listing_id", "organisation", "records_lost", "messy")
HEALTH = Layout("health_notices", "notice_id", "name_of_covered_entity", "individuals_affected", "messy", "date_of_breach")
EVENTS = Layout("cyber_incidents", "incident_id", "organization", "magnitude", "magnitude")
STATES = Layout("state_notices", "notice_id", "name", "residents_affected")
EXPLOITS = Layout("defi_exploits", "exploit_id", "protocol", "loss_usd_approx")


@dataclass(frozen=True)
class Export:
    """A source's CSV file or folder, and how it is written."""
    path: str
    layout: Layout
    sep: str = ","
    encoding: str = "UTF-8"


EXPORTS = {
    "IIB": Export("iib.csv", LISTINGS), "HHS": Export("hhs.csv", HEALTH), "DBN": Export("dbn.csv", LISTINGS),
    "DBEN": Export("dben.csv", LISTINGS, sep=";"), "DF1": Export("df1.csv", LISTINGS), "CE": Export("events.csv", EVENTS),
    "WA": Export("states.csv", STATES), "DHL": Export("exploits.csv", EXPLOITS),
}


def typed_records(rows: DataFrame, layout: Layout, source: Column) -> DataFrame:
    """One row of ``SCHEMA`` for each record with a year in 2004-2026.

    Listings without a victim, and their banner rows, are left out.
    """
    if lacking := missing_columns(rows, [layout.key, layout.entity, layout.year]):
        raise ValueError(f"columns not found: {', '.join(lacking)}")
    text = lambda name: blank_to_null(optional_column(rows, name).cast("string"))
    count = text(layout.records)
    slim = rows.select(
        source.alias("source_id"), text(layout.key).try_cast("long").alias("record_id"), text(layout.year).alias("year"),
        text(layout.entity).alias("entity"), (count_text(count) if layout.count == "messy" else count).alias("records"),
        F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns]).alias("copy"))
    year = date_parts(F.col("year"))[0] if layout is HEALTH else year_from_text(F.col("year"))
    parse = {"messy": count_from_text, "magnitude": parse_magnitude, "number": to_double}[layout.count]
    kept = slim.withColumn("year", year).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    if layout is LISTINGS:
        kept = kept.where(~F.col("entity").startswith("visualisation") & (strip_ws(F.col("entity")) != ""))
    return kept.dropDuplicates(["source_id", "record_id", "copy"]).select(
        "source_id", "record_id", "year", blank_to_null(strip_ws(F.col("entity"))).alias("entity"),
        parse(F.col("records")).alias("records"))


def source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed records of all eight sources, from the Parquet tables."""
    listings = read_table(spark, base_dir, LISTINGS.table)
    publishers = [source for source, export in EXPORTS.items() if export.layout is LISTINGS]
    out = typed_records(listings.where(F.col("source_id").isin(publishers)), LISTINGS, F.col("source_id"))
    for source, export in EXPORTS.items():
        if export.layout is not LISTINGS:
            out = out.union(typed_records(read_table(spark, base_dir, export.layout.table), export.layout, F.lit(source)))
    return out


def _load(spark: SparkSession, folder: str, source: str, export: Export, out: str) -> tuple:
    """Write the records of one source and return its row of the status table."""
    try:
        rows = read_csv_text(spark, f"{folder}/{export.path}", export.sep, export.encoding)
        seen = Observation()
        records = typed_records(rows.observe(seen, F.count(F.lit(1)).alias("rows")), export.layout, F.lit(source))
        records.write.parquet(f"{out}/{source}")
        return source, "loaded", seen.get["rows"], spark.read.parquet(f"{out}/{source}").count(), None
    except (PySparkException, Py4JJavaError, ValueError) as error:
        absent = isinstance(error, PySparkException) and error.getCondition() == "PATH_NOT_FOUND"
        return source, "missing" if absent else "failed", None, None, str(error).splitlines()[0][:500]


def load_exports(spark: SparkSession, folder: str, output_dir: str | None = None,
                 exports: dict[str, Export] = EXPORTS) -> DataFrame:
    """Load the CSV exports in ``folder`` into one incident table, and return it as written.

    Writes ``incidents/<source>`` for each source that loads, and ``status`` with
    the rows read and kept, or why a source is missing or failed, below
    ``output_dir``, a new folder.  It is an error if no source loads.
    """
    out = output_dir or scratch_folder(spark, "exports")
    status = [_load(spark, folder, source, export, f"{out}/incidents") for source, export in exports.items()]
    spark.createDataFrame(status, STATUS).coalesce(1).write.parquet(f"{out}/status")
    loaded = [f"{out}/incidents/{row[0]}" for row in status if row[1] == "loaded"]
    if not loaded:
        raise FileNotFoundError(f"none of the {len(status)} exports in {folder} loaded: " + "; ".join(f"{r[0]}: {r[4]}" for r in status))
    return spark.read.schema(SCHEMA).parquet(*loaded)
