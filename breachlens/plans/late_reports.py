"""Expected final incident counts: recent years corrected for incidents that are reported years later.

Incidents form a triangle of event year and delay.  How much the counts of older
years grew from one year of delay to the next says how much those of recent years
still will.  The incidents are counted once; all else works on one row for each
pair of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.session import written
from breachlens.sources.tables import read_table


def triangle(incidents: DataFrame) -> DataFrame:
    """Incidents by event year and delay in years, with the last year seen: event_year, delay, n, last."""
    event, arrival = F.year("event_date"), F.year("ingested_at")
    counts = incidents.where("event_date is not null").groupBy(event.alias("event_year"), arrival.alias("arrival")).agg(
        F.count(F.lit(1)).alias("n"))
    last = counts.agg(F.max(F.greatest("event_year", "arrival")).alias("last"))  # a single row
    return counts.crossJoin(F.broadcast(last)).groupBy(
        "event_year", F.greatest(F.col("arrival") - F.col("event_year"), F.lit(0)).alias("delay"), "last").agg(F.sum("n").alias("n"))


def growth(cells: DataFrame) -> DataFrame:
    """By how much counts grow from each delay to the next, over the years old enough to tell: delay, growth."""
    steps = cells.agg(F.max("delay").alias("most")).where("most > 0").select(F.explode(F.sequence(F.lit(0), F.col("most") - 1)).alias("step"))
    old = F.col("event_year") <= F.col("last") - F.col("step") - 1
    # One row for each year of delay, against one for each pair of years.
    sums = F.broadcast(steps).join(cells, old & (F.col("delay") <= F.col("step") + 1), "left").groupBy("step").agg(
        F.sum("n").alias("after"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n"))).alias("before"))
    return sums.select(F.col("step").alias("delay"), F.coalesce(F.col("after") / F.col("before"), F.lit(1.0)).alias("growth"))


def nowcast(incidents: DataFrame) -> DataFrame:
    """Per event year of ``incidents`` (event_date, ingested_at): reported so far, expected in the end, and the share reported."""
    cells = written(triangle(incidents), "triangle")
    years = cells.groupBy("event_year", "last").agg(F.sum("n").alias("reported"))
    ahead = years.join(F.broadcast(growth(cells)), F.col("delay") >= F.col("last") - F.col("event_year"), "left")
    out = ahead.groupBy("event_year", "reported").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"))
    return out.select("event_year", "reported", (F.col("reported") * F.col("growth")).alias("expected"),
                      (1 / F.col("growth")).alias("share_reported"))


def late_report_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected final incident count of each event year of the event database."""
    return nowcast(read_table(spark, base_dir, "cyber_incidents"))
