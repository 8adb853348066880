"""Audience report jobs: daily, lifetime, recent and new audiences, periods, accounts,
engagement and client attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings, day_ms, last_finished_month, last_finished_week
from classpulse.operators import audience as au
from classpulse.operators import events as ev
from classpulse.operators import sessions as ss
from classpulse.plans.common import clean, on_day, warehouse_root
from classpulse.plans.visitors import daily_between, lifetime_through, sessions_between
from classpulse.sources.sinks import publish_day
from classpulse.sources.tables import Tables

AUDIENCE_TOTAL_COLUMNS = ["product_id", "company", "country", "province", "city", "visitors", "events", "sessions"]


def audience_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Visitors, events and sessions per product, channel and area on the run day."""
    t = Tables(spark, tables_dir)
    return au.audience_daily(daily_between(t, s.day, s.day, s))


def audience_total(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime audience through the run day per product, channel and latest area."""
    t = Tables(spark, tables_dir)
    return au.audience_total(lifetime_through(t, s.day, s)).select(*AUDIENCE_TOTAL_COLUMNS)


def audience_since(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime audience of visitors seen after D minus ``recent_days`` days."""
    t = Tables(spark, tables_dir)
    cutoff = day_ms(dt.date.fromisoformat(s.day) - dt.timedelta(days=s.recent_days))
    return au.audience_since(lifetime_through(t, s.day, s), cutoff).select(*AUDIENCE_TOTAL_COLUMNS)


def audience_new(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Audience of the (account, device) pairs first seen on the run day."""
    t = Tables(spark, tables_dir)
    new = ss.new_visitors(lifetime_through(t, s.day, s), s.day)
    return au.audience_new(new).select(*AUDIENCE_TOTAL_COLUMNS)


def _periods(day: str):
    w0, w1 = last_finished_week(day)
    m0, m1 = last_finished_month(day)
    return [("week", w0, w1), ("month", m0, m1)]


def period_audience(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Active, new and signed-in devices for the last finished week and month."""
    t = Tables(spark, tables_dir)
    # One daily table feeds both the period activity and the lifetime first access,
    # so the plan computes it once and reuses its exchanges.
    daily = daily_between(t, s.history_start, s.day, s)
    return au.period_audience(daily, ss.visitor_lifetime(daily, None), _periods(s.day))


def active_accounts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Distinct active accounts over the 30-day, 6-month and 1-day windows of the run day."""
    t = Tables(spark, tables_dir)
    return au.active_accounts(daily_between(t, s.history_start, s.day, s), s.day)


def engagement_summary(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Launch, device and time measures of the run day over channel/province subsets."""
    t = Tables(spark, tables_dir)
    return au.engagement_summary(sessions_between(t, s.day, s.day, s), s.day)


def engagement_distribution(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Devices of the run day in launch, time and time-per-launch bands."""
    t = Tables(spark, tables_dir)
    return au.engagement_distribution(sessions_between(t, s.day, s.day, s))


def _profiled_day(t: Tables, s: RunSettings) -> DataFrame:
    columns = ["event_date", "product_id", "company", "device_id", "country", "province", "log_version", "hardware", "os"]
    v2 = clean(t, s.day, s.day, s, columns=columns).where(F.col("log_version") == "2")
    return ev.profile_clients(v2, t.code_aliases)


def top_client_attributes(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Top 10 values of each client attribute by devices, per product and area."""
    t = Tables(spark, tables_dir)
    return au.top_client_attributes(_profiled_day(t, s)).select(
        "attribute", "product_id", "company", "country", "province", "value", "devices", "rank"
    )


def client_combinations(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Version-2 events per combination of client attributes on the run day."""
    t = Tables(spark, tables_dir)
    return au.client_combinations(_profiled_day(t, s))


def approx_audience_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Estimated distinct devices per product, province and day over the whole history."""
    t = Tables(spark, tables_dir)
    columns = ["event_date", "product_id", "device_id", "country", "province"]
    return au.approx_audience_daily(clean(t, s.history_start, s.history_end, s, columns=columns), s.home_country)


def audience_reports_daily(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None,
    daily_history: DataFrame | None = None, lifetime: DataFrame | None = None,
) -> DataFrame:
    """Daily audience report job for D.

    Writes the daily, total, recent, new and active-account reports as
    ``report_day`` partitions; the week report only on Mondays and the month
    report only on the 1st, keyed by period type. Returns the daily report.
    ``daily_history`` (daily visitors up to D) and ``lifetime`` (the lifetime
    snapshot of D) may come from the warehouse; otherwise they are rebuilt.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    if daily_history is None:
        daily_history = daily_between(t, s.history_start, s.day, s)
    daily = daily_history.where(F.col("event_date") <= F.lit(s.day).cast("date")).cache()
    lifetime = (ss.visitor_lifetime(daily, None) if lifetime is None else lifetime).cache()
    d = F.lit(s.day).cast("date")
    cutoff = day_ms(dt.date.fromisoformat(s.day) - dt.timedelta(days=s.recent_days))
    reports = {
        "audience_daily": au.audience_daily(on_day(daily, s.day)),
        "audience_total": au.audience_total(lifetime),
        "audience_since": au.audience_since(lifetime, cutoff),
        "audience_new": au.audience_new(ss.new_visitors(lifetime, s.day)),
        "active_accounts": au.active_accounts(daily, s.day),
    }
    run = dt.date.fromisoformat(s.day)
    periods = [p for p in _periods(s.day) if (p[0] == "week" and run.weekday() == 0) or (p[0] == "month" and run.day == 1)]
    if periods:
        reports["period_audience"] = au.period_audience(daily, lifetime, periods)
    written = {
        name: publish_day(df.withColumn("report_day", d), f"{root}/{name}", "report_day", s.day, [c for c in df.columns if c == "period_type"])
        for name, df in reports.items()
    }
    daily.unpersist()
    lifetime.unpersist()
    return written["audience_daily"].where(F.col("report_day") == d).drop("report_day")
