"""Visitor jobs: client sessions, daily and lifetime visitors, new visitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import sessions as ss
from classpulse.plans.common import clean, days, on_day, warehouse_root
from classpulse.sources.sinks import publish_day, publish_period, read_back
from classpulse.sources.snapshots import add_day, publish_buckets
from classpulse.sources.tables import Tables

DEVICE_SESSION_COLUMNS = [
    "product_id", "company", "device_id", "group_id", "event_date", "remote_addr", "province",
    "city", "district", "active_user", "first_access_time", "last_access_time", "action_count",
    "launch_count", "launch_used_time",
]
VISITOR_DAILY_COLUMNS = [
    "product_id", "company", "active_user", "device_id", "event_date", "remote_addr", "province",
    "city", "first_access_time", "last_access_time", "action_count", "launch_used_time",
    "launch_count", "session_count",
]
LIFETIME_OUT = [
    "product_id", "company", "active_user", "device_id", "province", "first_access_time",
    "last_access_time", "action_count", "session_count", "active_days",
]
NEW_VISITOR_COLUMNS = ["product_id", "company", "active_user", "device_id", "province", "first_access_time"]


def sessions_between(t: Tables, first: str, last: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Device sessions of every event day in [first, last] (all columns)."""
    return ss.device_sessions(clean(t, first, last, s, columns=ss.EVENT_COLUMNS), s)


def daily_between(t: Tables, first: str, last: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Daily visitors of every event day in [first, last] (all columns)."""
    return ss.visitor_daily(sessions_between(t, first, last, s))


def lifetime_through(t: Tables, day: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime visitors from the start of the history through ``day``."""
    return ss.visitor_lifetime(daily_between(t, s.history_start, day, s), None)


def places_through(t: Tables, day: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Where each visitor of the history through ``day`` was last."""
    return ss.visitor_places(clean(t, s.history_start, day, s, columns=ss.EVENT_COLUMNS), s)


def launch_metrics(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Launches and active seconds per client session of the run day, 15-minute rule."""
    t = Tables(spark, tables_dir)
    return ss.launch_metrics(
        clean(t, s.day, s.day, s, columns=["start_time", "group_id", "product_id", "company", "device_id"]), gap_ms=s.launch_gap_ms
    )


def device_sessions(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Home-country client sessions of the run day, per device."""
    t = Tables(spark, tables_dir)
    return sessions_between(t, s.day, s.day, s).select(*DEVICE_SESSION_COLUMNS)


def peak_sessions(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """The greatest number of sessions open at once per product and day of the history, to size the servers."""
    return ss.peak_sessions(sessions_between(Tables(spark, tables_dir), s.history_start, s.history_end, s))


def account_sessions(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Home-country client sessions of the run day, per signed-in account."""
    t = Tables(spark, tables_dir)
    out = ss.account_sessions(clean(t, s.day, s.day, s, columns=ss.EVENT_COLUMNS), s)
    return out.select(
        "product_id", "company", "active_user", "group_id", "event_date", "device_id", "province",
        "action_count", "launch_count", "launch_used_time",
    )


def visitor_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Daily visitors (product, channel, account, device, day) from the history start to the run day."""
    t = Tables(spark, tables_dir)
    return daily_between(t, s.history_start, s.day, s).select(*VISITOR_DAILY_COLUMNS)


def visitor_lifetime(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Lifetime visitors through the run day, built from every day of the history and stored as the snapshot of D."""
    return merge_visitor_lifetime(spark, tables_dir, None, s, out_dir)


def merge_visitor_lifetime(
    spark: SparkSession, tables_dir: str, previous_snapshot: str | None, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Store the lifetime snapshot of the run day D: the snapshot folder of D-1 with D added.

    ``previous_snapshot`` ``None`` says that there is none; all days of the history are then read.
    """
    t = Tables(spark, tables_dir)
    root = f"{out_dir or warehouse_root(spark, tables_dir)}/visitor_lifetime"
    if previous_snapshot is None:
        lifetime = publish_buckets(lifetime_through(t, s.day, s), root, s.day, ss.LIFETIME_KEYS)
    else:
        lifetime = add_day(ss.visitor_lifetime, daily_between(t, s.day, s.day, s), previous_snapshot, root, s.day, ss.LIFETIME_KEYS)
    return lifetime.select(*LIFETIME_OUT)


def new_visitors(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """(account, device) pairs first seen on the run day."""
    t = Tables(spark, tables_dir)
    return ss.new_visitors(lifetime_through(t, s.day, s), s.day).select(*NEW_VISITOR_COLUMNS)


def sessions_and_visitors_daily(
    spark: SparkSession,
    tables_dir: str,
    s: RunSettings = DEFAULTS,
    previous_snapshot: str | None = None,
    out_dir: str | None = None,
    clean_day: DataFrame | None = None,
) -> DataFrame:
    """Daily visitor job for the run day D.

    Writes the device sessions and daily visitors of D as their ``event_date``
    partitions (replacing them), the lifetime snapshot of D to its own folder,
    and the new visitors of D; returns the new visitors read back.

    ``previous_snapshot`` is the lifetime snapshot folder of D-1; ``None``
    bootstraps: the daily visitors of every earlier day are built and stored too,
    and the lifetime table comes from all of them. ``clean_day``
    is the stored clean fact of D; ``None`` cleans the raw log here.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    if clean_day is None:
        clean_day = clean(t, s.day, s.day, s, columns=ss.EVENT_COLUMNS)
    sessions = ss.device_sessions(clean_day, s)
    sessions_d = on_day(publish_day(sessions, f"{root}/device_sessions", "event_date", s.day), s.day)
    daily_d = on_day(publish_day(ss.visitor_daily(sessions_d), f"{root}/visitor_daily", "event_date", s.day), s.day)
    if previous_snapshot is None:
        before = (dt.date.fromisoformat(s.day) - dt.timedelta(days=1)).isoformat()
        if before >= s.history_start:
            earlier = daily_between(t, s.history_start, before, s)
            publish_period(earlier, f"{root}/visitor_daily", "event_date", days(s.history_start, before))
        stored = read_back(spark, f"{root}/visitor_daily", daily_d)
        lifetime = ss.visitor_lifetime(stored.where(F.col("event_date") <= F.lit(s.day).cast("date")), None)
        lifetime = publish_buckets(lifetime, f"{root}/visitor_lifetime", s.day, ss.LIFETIME_KEYS)
    else:
        lifetime = add_day(ss.visitor_lifetime, daily_d, previous_snapshot, f"{root}/visitor_lifetime", s.day, ss.LIFETIME_KEYS)
    new = ss.new_visitors(lifetime, s.day).withColumn("event_date", F.lit(s.day).cast("date"))
    new = publish_day(new, f"{root}/new_visitors", "event_date", s.day)
    return on_day(new, s.day).select(*NEW_VISITOR_COLUMNS)


def account_visitors_daily(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None,
    clean_day: DataFrame | None = None,
) -> DataFrame:
    """Account-keyed daily job: writes the account sessions of D and returns the
    daily account rows built from them."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    if clean_day is None:
        clean_day = clean(t, s.day, s.day, s, columns=ss.EVENT_COLUMNS)
    sessions = ss.account_sessions(clean_day, s)
    sessions_d = on_day(publish_day(sessions, f"{root}/account_sessions", "event_date", s.day), s.day)
    return ss.account_daily(sessions_d).select(
        "product_id", "company", "active_user", "event_date", "device_id", "action_count",
        "launch_count", "session_count",
    )
