"""Table readers.

Tables are Parquet datasets named ``<name>.parquet`` under a base folder (a
single file or a folder of part files).  Raw CSV exports are read with every
column as text, so typing happens in explicit, guarded projections rather than
by schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_state(spark: SparkSession, base_dir: str) -> int:
    """A number that changes when a file below ``base_dir`` is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(base_dir).select("path", "length", "modificationTime"))
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime") % 2 ** 40)).first()[0] or 0


def normalise_header(name: str, slash: bool = False) -> str:
    """Header as the loaders expect it: trimmed, lower-case, spaces as '_'."""
    out = name.strip().lower().replace(" ", "_")
    return out.replace("/", "_") if slash else out


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                  slash: bool = False) -> DataFrame:
    """Read a CSV export (a file, or a folder of parts) with normalised headers; every column is text.

    Quoted fields may hold separators, quotes and line breaks, so one file is one
    task: large exports should come in parts.  A row with too few or too many
    fields fails the read, as a quote left open would otherwise swallow rows
    unnoticed.
    """
    df = spark.read.csv(path, header=True, sep=sep, encoding=encoding, multiLine=True, escape='"', mode="FAILFAST",
                        inferSchema=False)
    return df.toDF(*[normalise_header(c, slash) for c in df.columns])


def optional_column(df: DataFrame, name: str, default=None, dtype: str = "string"):
    """Column ``name`` when the table has it, else a constant default."""
    if name in df.columns:
        return F.col(name)
    return F.lit(default).cast(dtype)


def missing_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The names in ``names`` that the table lacks."""
    return [n for n in names if n not in df.columns]
