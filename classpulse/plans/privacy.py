"""Remove accounts that were deleted at the source from the stored events and all that was derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import entities as en
from classpulse.operators import items as it
from classpulse.operators import sessions as ss
from classpulse.operators.people import is_account
from classpulse.plans import items
from classpulse.plans.common import clean, days, warehouse_root
from classpulse.plans.visitors import LIFETIME_OUT
from classpulse.session import materialize
from classpulse.sources.sinks import publish_period
from classpulse.sources.snapshots import publish_buckets
from classpulse.sources.tables import Tables


def deleted_accounts(t: Tables, s: RunSettings = DEFAULTS) -> DataFrame:
    """(user_id) of accounts that the change log knows but that have no live row under any product or channel."""
    known = en.account_changes(t.user_changes, s.day_key, s.partner_channel, s.partner_product)
    live = en.current_users(t.user_changes, s.day_key, s.partner_channel, s.partner_product).select("user_id")
    return known.where(is_account(F.col("user_id"))).select("user_id").distinct().join(live, "user_id", "left_anti")


def _derive_days(root: str, events: DataFrame, period: list[dt.date], s: RunSettings) -> None:
    """Store the device sessions and daily visitors of ``period`` from its clean events."""
    sessions = publish_period(ss.device_sessions(events, s), f"{root}/device_sessions", "event_date", period)
    sessions = sessions.where(F.col("event_date").isin(period))
    publish_period(ss.visitor_daily(sessions), f"{root}/visitor_daily", "event_date", period)


def _derive_lifetimes(t: Tables, root: str, events: DataFrame, s: RunSettings) -> DataFrame:
    """Store the lifetime snapshots of D from clean events and the stored daily visitors; returns the visitors' one."""
    upto = F.col("event_date") <= F.lit(s.run_date)
    reading = it.item_user_daily(items.sessions_between(t, s.history_start, s.day, s, events.where(upto)))
    publish_buckets(it.item_user_lifetime(reading), f"{root}/item_user_lifetime", s.day, it.LIFETIME_KEYS)
    daily = events.sparkSession.read.parquet(f"{root}/visitor_daily").where(upto)
    return publish_buckets(ss.visitor_lifetime(daily, None), f"{root}/visitor_lifetime", s.day, ss.LIFETIME_KEYS)


def store_history(t: Tables, root: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Store clean events, sessions and daily visitors of every day through D, and the lifetime snapshots of D."""
    period = days(s.history_start, s.day)
    events = publish_period(clean(t, s.history_start, s.day, s), f"{root}/clean_events", "event_date", period)
    _derive_days(root, events.where(F.col("event_date").isin(period)), period, s)
    return _derive_lifetimes(t, root, events, s)


def erase_stored_accounts(t: Tables, root: str, accounts: DataFrame, s: RunSettings = DEFAULTS) -> list[dt.date]:
    """Delete the events of ``accounts`` (user_id) under ``root`` and correct every table derived from them.

    Sessions and daily visitors are built anew for the days that had such events;
    other days are left untouched. Returns those days; without any, nothing is written.
    The events themselves go last, so a run that stopped part way finds them again and does the rest.
    """
    events = t.action_log.sparkSession.read.parquet(f"{root}/clean_events")
    accounts, theirs = materialize(accounts), F.col("active_user") == F.col("user_id")
    touched = sorted(r[0] for r in events.join(accounts, theirs, "left_semi").select("event_date").distinct().collect())
    if touched:
        left = events.join(accounts, theirs, "left_anti")
        corrected = left.where(F.col("event_date").isin(touched))
        _derive_days(root, corrected, touched, s)
        _derive_lifetimes(t, root, left, s)
        # A write replaces days only once it has read them all.
        publish_period(corrected, f"{root}/clean_events", "event_date", touched)
    return touched


def erase_accounts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Store the history, then erase the accounts deleted at the source from all of it; returns the lifetime visitors left."""
    t = Tables(spark, tables_dir)
    root = out_dir or f"{warehouse_root(spark, tables_dir)}/erasure"
    store_history(t, root, s)
    erase_stored_accounts(t, root, deleted_accounts(t, s), s)
    return spark.read.parquet(f"{root}/visitor_lifetime/snapshot_day={s.day}").select(*LIFETIME_OUT)
