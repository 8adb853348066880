"""Jobs that store daily summaries and answer longer periods from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import summaries as su
from classpulse.operators.sessions import session_input
from classpulse.plans import items, visitors
from classpulse.plans.common import clean, days, warehouse_root
from classpulse.sources.sinks import publish_period
from classpulse.sources.tables import Tables

VISIT_COLUMNS = ["event_date", "start_time", "group_id", "action_title", "product_id", "company", "device_id", "country"]


def store_device_sketches(
    t: Tables, root: str, first: str, last: str, s: RunSettings = DEFAULTS
) -> DataFrame:
    """Store the device summary of every day in [first, last]; returns all stored days."""
    events = session_input(clean(t, first, last, s, columns=VISIT_COLUMNS), s)
    return publish_period(su.device_sketches(events), f"{root}/device_sketches", "event_date", days(first, last))


def audience_change(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Devices that stayed, came and went between any two weeks of the history, from stored daily summaries."""
    root = out_dir or warehouse_root(spark, tables_dir)
    stored = store_device_sketches(Tables(spark, tables_dir), root, s.history_start, s.history_end, s)
    period = days(s.history_start, s.history_end)
    return su.audience_change(stored.where(F.col("event_date").between(period[0], period[-1])), period[0], period[-1])


def store_duration_sketches(
    t: Tables, root: str, first: str, last: str, s: RunSettings = DEFAULTS
) -> DataFrame:
    """Store the summary of session and reading times of every day in [first, last]; returns all stored days."""
    launches = visitors.sessions_between(t, first, last, s)
    readings = items.sessions_between(t, first, last, s).where("dwell_ms > 0")  # others were never closed
    columns = ["product_id", "event_date"]
    values = launches.select(*columns, F.lit("session_seconds").alias("measure"), F.col("launch_used_time").alias("value")).unionByName(
        readings.select(*columns, F.lit("reading_ms").alias("measure"), F.col("dwell_ms").alias("value"))
    )
    return publish_period(su.duration_sketches(values), f"{root}/duration_sketches", "event_date", days(first, last))


def usage_percentiles(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Median and 95th percentile of session and reading times per product and month, from stored daily summaries."""
    root = out_dir or warehouse_root(spark, tables_dir)
    stored = store_duration_sketches(Tables(spark, tables_dir), root, s.history_start, s.history_end, s)
    period = days(s.history_start, s.history_end)
    return su.monthly_percentiles(stored.where(F.col("event_date").between(period[0], period[-1])))
