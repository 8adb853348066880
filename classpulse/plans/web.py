"""Web traffic report jobs (web products only) and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import audience as au
from classpulse.operators import sessions as ss
from classpulse.operators import web as wb
from classpulse.plans.common import clean, warehouse_root
from classpulse.plans.visitors import daily_between, sessions_between
from classpulse.session import materialize
from classpulse.sources.sinks import publish_day
from classpulse.sources.tables import Tables


ACTIVITY_COLUMNS = ["event_date", "product_id", "active_user", "device_id", "country", "province", "city", "district"]


def _web(df: DataFrame, s: RunSettings) -> DataFrame:
    return df.where(F.col("product_id").isin(list(s.web_products)))


def _day_with(spark: SparkSession, tables_dir: str, column: str, s: RunSettings) -> DataFrame:
    return clean(Tables(spark, tables_dir), s.day, s.day, s, columns=["event_date", "product_id", "company", column])


def resolution_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Events per web product and screen resolution on the run day."""
    return wb.resolution_counts(_web(_day_with(spark, tables_dir, "hardware", s), s))


def browser_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Events per web product and browser on the run day."""
    return wb.browser_counts(_web(_day_with(spark, tables_dir, "soft", s), s))


def visit_frequency(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Visitors per web product and area by sessions that day."""
    return wb.visit_frequency(_web(sessions_between(Tables(spark, tables_dir), s.day, s.day, s), s))


def visit_depth(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Sessions per web product and area by events per session."""
    return wb.visit_depth(_web(sessions_between(Tables(spark, tables_dir), s.day, s.day, s), s))


def unique_ips(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Distinct client addresses per web product and area on the run day."""
    return wb.unique_ips(_web(daily_between(Tables(spark, tables_dir), s.day, s.day, s), s))


def traffic_ratios(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Sessions and events per visitor and events per session for web products."""
    daily = _web(daily_between(Tables(spark, tables_dir), s.day, s.day, s), s)
    return wb.traffic_ratios(au.audience_daily(daily))


def activity_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Events per product, account, device and area by day and by month."""
    return wb.activity_counts(clean(Tables(spark, tables_dir), s.history_start, s.history_end, s, columns=ACTIVITY_COLUMNS))


def activity_histogram(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Devices and events per product and period in event-count bands."""
    columns = ["event_date", "start_time", "product_id", "device_id"]
    return wb.activity_histogram(clean(Tables(spark, tables_dir), s.history_start, s.history_end, s, columns=columns))


def visitor_geography(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Visitor-area rows per product, area and period."""
    return wb.visitor_geography(activity_counts(spark, tables_dir, s), s.home_country)


def web_traffic_reports(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None,
    clean_day: DataFrame | None = None, sessions_day: DataFrame | None = None, daily_day: DataFrame | None = None,
) -> DataFrame:
    """Daily web report job for D: writes the six web reports as ``report_day``
    partitions (a rerun replaces them) and returns the visit-depth report.
    The clean events, device sessions and daily visitors of D may be passed in
    from the warehouse; otherwise they are built from the raw log."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    if clean_day is None:
        clean_day = materialize(clean(t, s.day, s.day, s))
    if sessions_day is None:
        sessions_day = materialize(ss.device_sessions(clean_day, s))
    events, sessions = _web(clean_day, s), _web(sessions_day, s)
    daily = _web(ss.visitor_daily(sessions_day) if daily_day is None else daily_day, s)
    reports = {
        "resolution_counts": wb.resolution_counts(events),
        "browser_counts": wb.browser_counts(events),
        "visit_frequency": wb.visit_frequency(sessions),
        "visit_depth": wb.visit_depth(sessions),
        "unique_ips": wb.unique_ips(daily),
        "traffic_ratios": wb.traffic_ratios(au.audience_daily(daily)),
    }
    d = F.lit(s.day).cast("date")
    written = {
        name: publish_day(df.withColumn("report_day", d), f"{root}/{name}", "report_day", s.day)
        for name, df in reports.items()
    }
    return written["visit_depth"].where(F.col("report_day") == d).drop("report_day")
