"""Item usage jobs: reading time per session, day and lifetime; downloads; cubes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings, school_year_start
from classpulse.functions.frames import current_state
from classpulse.functions.timeutil import utc_hour_start
from classpulse.operators import events as ev
from classpulse.operators import items as it
from classpulse.operators import related
from classpulse.plans.common import clean, on_day, warehouse_root
from classpulse.session import materialize
from classpulse.sources.sinks import publish_day, publish_snapshot
from classpulse.sources.snapshots import add_day, publish_buckets
from classpulse.sources.tables import Tables


# Clean event columns that item usage is built from.
ITEM_EVENT_COLUMNS = [
    "event_date", "start_time", "group_id", "action_title", "product_id", "company", "device_id", "active_user", "passive_obj",
    "country", "province", "city", "district",
]


def _reading_actions(s: RunSettings) -> list[str]:
    return [a for pair in s.reading_families for a in pair]


def resolved_events(t: Tables, first: str, last: str, actions: list[str], s: RunSettings) -> DataFrame:
    """Clean events of [first, last] with the given actions, items resolved."""
    rows = clean(t, first, last, s, actions, ITEM_EVENT_COLUMNS)
    return ev.resolve_items(rows, t.code_aliases, t.item_changes)


def sessions_between(t: Tables, first: str, last: str, s: RunSettings, clean_rows: DataFrame | None = None) -> DataFrame:
    if clean_rows is None:
        rows = resolved_events(t, first, last, _reading_actions(s), s)
    else:
        reading = clean_rows.where(F.col("action_title").isin(_reading_actions(s)))
        rows = ev.resolve_items(reading, t.code_aliases, t.item_changes)
    return it.item_sessions(rows, s.home_country, s.other_stage, s.reading_families)


def lifetime_through(t: Tables, day: str, s: RunSettings) -> DataFrame:
    return it.item_user_lifetime(it.item_user_daily(sessions_between(t, s.history_start, day, s)))


def items_current(t: Tables) -> DataFrame:
    return current_state(t.item_changes, ["id"]).select(
        F.col("id").alias("item_id"), "stage", "subject", "grade"
    )


def dwell_time(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Reading time per (session, device, item, family) on the run day."""
    t = Tables(spark, tables_dir)
    return it.dwell_time(resolved_events(t, s.day, s.day, _reading_actions(s), s), s.reading_families)


def item_sessions(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Per home-country session and item: reading time, opens and events on the run day."""
    return sessions_between(Tables(spark, tables_dir), s.day, s.day, s)


ITEM_DAILY_COLUMNS = [
    "product_id", "company", "province", "city", "item_id", "family", "event_date", "dwell_ms",
    "opens", "events", "mean_ms", "users",
]


def item_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Signed-in reading per item and area on the run day."""
    t = Tables(spark, tables_dir)
    return it.item_daily(sessions_between(t, s.day, s.day, s)).select(*ITEM_DAILY_COLUMNS)


def item_user_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Reading per account, item and area on the run day."""
    t = Tables(spark, tables_dir)
    return it.item_user_daily(sessions_between(t, s.day, s.day, s))


def item_user_lifetime(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, previous_snapshot: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Lifetime reading per account and item through the run day, written as the
    snapshot of D in its own folder; merged from ``previous_snapshot`` (D-1) or,
    with ``None``, bootstrapped from the whole history."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    if previous_snapshot is None:
        return publish_buckets(lifetime_through(t, s.day, s), f"{root}/item_user_lifetime", s.day, it.LIFETIME_KEYS)
    today = it.item_user_daily(sessions_between(t, s.day, s.day, s))
    return add_day(it.item_user_lifetime, today, previous_snapshot, f"{root}/item_user_lifetime", s.day, it.LIFETIME_KEYS)


def related_items(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """For each item the ten others most read by the same accounts through the run day, to recommend further reading."""
    reads = lifetime_through(Tables(spark, tables_dir), s.day, s).where("lower(active_user) <> 'null'")
    return related.related_items(reads.select("item_id", F.col("active_user").alias("reader")))


def new_item_users(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """(account, item, family, city) rows first seen on the run day."""
    lt = lifetime_through(Tables(spark, tables_dir), s.day, s)
    return it.new_item_users(lt, s.day).select("product_id", "active_user", "item_id", "family", "city", "first_day")


def item_downloads(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Downloads per item and area on the run day (raw item ids, any country)."""
    t = Tables(spark, tables_dir)
    return it.item_downloads(resolved_events(t, s.day, s.day, list(s.download_actions), s))


def item_user_downloads(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime downloads per user, item and area through the run day, built from the whole history."""
    return merge_item_user_downloads(spark, tables_dir, None, s)


def merge_item_user_downloads(
    spark: SparkSession, tables_dir: str, previous_snapshot: str | None, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Write the per-user downloads of the run day D and the lifetime snapshot of D; returns the snapshot.

    ``previous_snapshot`` is the snapshot folder of D-1; ``None`` says that there
    is none, and the days before D are then counted from the event log.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    today = it.item_user_downloads(clean(t, s.day, s.day, s, s.download_actions, ITEM_EVENT_COLUMNS))
    dated = today.withColumn("event_date", F.lit(s.run_date))
    today = on_day(publish_day(dated, f"{root}/item_user_downloads_daily", "event_date", s.day), s.day).drop("event_date")
    if previous_snapshot is None:
        before = (s.run_date - dt.timedelta(days=1)).isoformat()
        earlier = clean(t, s.history_start, before, s, s.download_actions, ITEM_EVENT_COLUMNS)
        previous = it.item_user_downloads(earlier) if before >= s.history_start else None
    else:
        previous = spark.read.schema(today.schema).parquet(previous_snapshot)
    return publish_snapshot(it.item_user_downloads_lifetime(today, previous), f"{root}/item_user_downloads", s.day)


def _lifetime_with_items(t: Tables, s: RunSettings) -> DataFrame:
    return lifetime_through(t, s.day, s).join(items_current(t), "item_id", "left")


def item_usage_cube(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime reading over fifteen grouping sets of item attributes, channel and province."""
    return it.item_usage_cube(materialize(_lifetime_with_items(Tables(spark, tables_dir), s)))  # read twice


def item_usage_by_area(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime reading per product over subsets of channel and province."""
    return it.item_usage_by_area(lifetime_through(Tables(spark, tables_dir), s.day, s))


def item_usage_trend(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Daily reading trend per product and channel through the run day."""
    t = Tables(spark, tables_dir)
    return it.item_usage_trend(it.item_daily(sessions_between(t, s.history_start, s.day, s)))


def action_trend(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Events and devices per product and day for the download and resource action sets."""
    t = Tables(spark, tables_dir)
    sets = {"download": s.download_actions, "resource": s.resource_actions}
    actions = [a for codes in sets.values() for a in codes]
    columns = ["event_date", "action_title", "product_id", "device_id"]
    return it.action_trend(clean(t, s.history_start, s.history_end, s, actions, columns), sets)


def school_year_buyers(t: Tables, s: RunSettings) -> DataFrame:
    """Accounts with an order paid between the school-year start and the run day."""
    from classpulse.operators import sales as sa

    lines = sa.order_lines(t.order_changes, t.order_line_changes, s.day_key)
    start = school_year_start(s.day).isoformat()
    return lines.where(F.col("pay_day").between(F.lit(start).cast("date"), F.lit(s.day).cast("date"))).select("user_id")


def buyer_dwell(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Lifetime reading of this school year's paying users by province and subject/grade."""
    t = Tables(spark, tables_dir)
    return it.buyer_dwell(_lifetime_with_items(t, s), school_year_buyers(t, s))


def buyer_active_days(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Reading days since school-year start of this school year's paying users."""
    t = Tables(spark, tables_dir)
    first = max(school_year_start(s.day).isoformat(), s.history_start)
    sess = sessions_between(t, first, s.day, s).join(items_current(t).drop("stage"), "item_id", "left")
    return it.buyer_active_days(sess, school_year_buyers(t, s))


def imputed_dwell(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Estimated reading time (mean per pair × opens) per item, area, family and day,
    from hourly session-item rows over the whole history."""
    t = Tables(spark, tables_dir)
    rows = resolved_events(t, s.history_start, s.history_end, _reading_actions(s), s)
    rows = rows.withColumn("family", it.family_of(F.col("action_title"), s.reading_families)).withColumn(
        "_open", it.is_open(F.col("action_title"), s.reading_families)
    ).withColumn("hour", utc_hour_start(F.col("start_time")))
    keys = ["product_id", "province", "city", "group_id", "item_id", "family", "event_date", "hour"]
    hourly = it.pair_dwell(rows, keys).withColumn(
        "mean_ms", F.coalesce(F.try_divide(F.col("dwell_ms").cast("double"), F.col("pairs")), F.lit(0.0))
    )
    return it.imputed_dwell(hourly, ["product_id", "province", "city", "item_id", "family", "event_date"])


def item_usage_daily(
    spark: SparkSession,
    tables_dir: str,
    s: RunSettings = DEFAULTS,
    previous_snapshot: str | None = None,
    out_dir: str | None = None,
    clean_day: DataFrame | None = None,
) -> DataFrame:
    """Daily item-usage job for D.

    Writes item sessions, item daily, per-user daily, new item users and
    downloads as ``event_date`` partitions of D (replacing them) and the
    lifetime snapshot of D to its own folder, merged from ``previous_snapshot``
    (the snapshot of D-1; ``None`` bootstraps from the whole history).
    Returns item daily of D read back.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    sess = on_day(publish_day(sessions_between(t, s.day, s.day, s, clean_day), f"{root}/item_sessions", "event_date", s.day), s.day)
    daily = publish_day(it.item_daily(sess), f"{root}/item_daily", "event_date", s.day)
    user_daily = on_day(publish_day(it.item_user_daily(sess), f"{root}/item_user_daily", "event_date", s.day), s.day)
    if previous_snapshot is None:
        before = (dt.date.fromisoformat(s.day) - dt.timedelta(days=1)).isoformat()
        hist = it.item_user_daily(sessions_between(t, s.history_start, before, s)) if before >= s.history_start else None
        src = user_daily if hist is None else hist.unionByName(user_daily.select(*hist.columns))
        lifetime = publish_buckets(it.item_user_lifetime(src), f"{root}/item_user_lifetime", s.day, it.LIFETIME_KEYS)
    else:
        lifetime = add_day(
            it.item_user_lifetime, user_daily, previous_snapshot, f"{root}/item_user_lifetime", s.day, it.LIFETIME_KEYS
        )
    new = it.new_item_users(lifetime, s.day).withColumn("event_date", F.lit(s.day).cast("date"))
    publish_day(new, f"{root}/new_item_users", "event_date", s.day)
    if clean_day is None:
        dl = resolved_events(t, s.day, s.day, list(s.download_actions), s)
    else:
        dl = ev.resolve_items(clean_day.where(F.col("action_title").isin(list(s.download_actions))), t.code_aliases, t.item_changes)
    publish_day(it.item_downloads(dl), f"{root}/item_downloads", "event_date", s.day)
    return on_day(daily, s.day).select(*ITEM_DAILY_COLUMNS)
