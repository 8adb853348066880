"""Event jobs: raw-log cleaning steps, the clean fact, samples, exports and volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings, day_ms
from classpulse.functions.timeutil import DAY_MS, load_date, utc_date, utc_day_start, utc_hour_start
from classpulse.operators import events as ev
from classpulse.operators.layers import differences
from classpulse.plans.common import clean, days, warehouse_root
from classpulse.session import materialize
from classpulse.sources import event_lines as el
from classpulse.sources.sinks import publish_day, publish_period
from classpulse.sources.tables import Tables

ITEM_ACTIONS = ("bo1001", "bo1002", "lv2001", "lv2002", "rv3001", "rv3002", "dl5001", "dl5002")


def clean_events_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Clean event fact of the run day: writes it as its own ``event_date``
    partition (replacing only that partition) and returns it read back."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    out = publish_day(clean(t, s.day, s.day, s), f"{root}/clean_events", "event_date", s.day)
    return out.where(F.col("event_date") == F.lit(s.day).cast("date")).select(*[c for c in ev.CLEAN_COLUMNS if c != "put_date"])


def clean_events_backfill_month(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, month: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every event day of a month (default: the run day's month) from the
    loads of that month. The month has a folder of its own, replaced as a whole."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    month = month or s.day[:7]
    rows = ev.clean_events_month(t.action_log, t.ip_ranges, t.code_aliases, month, s)
    rows = rows.withColumn("event_month", F.lit(month))
    out = publish_day(rows, f"{root}/clean_events_backfill", "event_month", month, ["event_date"])
    return out.where(F.col("event_month") == month).select(
        "id", "event_date", "start_time", "group_id", "action_title", "product_id", "company", "device_id",
        "active_user", "country", "province", "city", "district",
    )


EVENT_KEY = ["group_id", "action_title", "start_time"]


def repair_stored_events(t: Tables, path: str, first: str, last: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Bring the stored clean events of [first, last] under ``path`` up to all loads there are by now.

    Only event days with a difference are replaced. Returns each event that was
    missing, or was kept in another version than the one with the smallest id.
    """
    spark = t.action_log.sparkSession
    raw = t.action_log.where((F.col("start_time") >= day_ms(first)) & (F.col("start_time") < day_ms(last) + DAY_MS))
    rebuilt = materialize(ev.clean_rows(raw, t.ip_ranges, t.code_aliases, s))
    stored = spark.read.schema(rebuilt.schema).parquet(path).where(F.col("event_date").between(*[F.lit(d).cast("date") for d in (first, last)]))
    found = materialize(differences(stored, rebuilt, "event_date", EVENT_KEY, "id"))
    differing = [row[0] for row in found.select("event_date").distinct().collect()]  # at most one row per day
    if differing:
        publish_period(rebuilt.where(F.col("event_date").isin(differing)), path, "event_date", differing)
    return found.select(
        "event_date", *EVENT_KEY, F.when(~F.col("one"), "missing").when(~F.col("other"), "extra").otherwise("changed").alias("difference"),
        F.col("one_value").alias("stored_id"), F.col("other_value").alias("rebuilt_id"),
    )


def repair_clean_events(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Store the history as the daily runs leave it, then bring in late and resent events; returns what the daily runs missed."""
    t = Tables(spark, tables_dir)
    path = f"{out_dir or warehouse_root(spark, tables_dir)}/clean_events_history"
    publish_period(clean(t, s.history_start, s.history_end, s), path, "event_date", days(s.history_start, s.history_end))
    return repair_stored_events(t, path, s.history_start, s.history_end, s)


def filter_events(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Raw events with a start time, without the noisy product-action pair."""
    raw = Tables(spark, tables_dir).action_log
    return ev.filter_events(raw, s.noise_product, s.noise_action).select("id", "product_id", "action_title", "start_time", "put_date")


def assign_event_date(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, keep_days: int = 2) -> DataFrame:
    """Raw events with their event day, kept within the lateness window of their load day."""
    raw = Tables(spark, tables_dir).action_log
    return ev.assign_event_date(raw, keep_days).select("id", "put_date", "load_date", "event_date", "start_time")


def geolocate_events(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every raw event with its address and geography from the address ranges."""
    t = Tables(spark, tables_dir)
    return ev.geolocate(t.action_log.select("id", "remote_addr"), t.ip_ranges)


def resolve_device(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every raw event with its resolved device id and cleaned client strings."""
    raw = Tables(spark, tables_dir).action_log
    return ev.resolve_device(raw).select("id", "device_id", "os_clean", "hardware_clean")


def remap_codes(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every raw event with its canonical channel, product and item codes."""
    t = Tables(spark, tables_dir)
    rows = t.action_log.select("id", "company", "product_id", "passive_obj")
    out = ev.remap_codes(rows, t.code_aliases, s.partner_channel, s.partner_product, item_col="passive_obj")
    return out.select("id", F.col("company").alias("company_out"), F.col("product_id").alias("product_out"), "item_out")


def dedupe_events(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """One raw event per (session, action, start time), earliest load then smallest id kept."""
    raw = Tables(spark, tables_dir).action_log.where(F.col("start_time").isNotNull())
    rows = raw.select("group_id", "action_title", "start_time", "id", "put_date", "active_user")
    return ev.dedupe_events(rows, order=["put_date", "id"])


def resolve_items(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Item id and attributes of every raw item event."""
    t = Tables(spark, tables_dir)
    rows = t.action_log.where(F.col("action_title").isin(list(ITEM_ACTIONS))).select("id", "passive_obj")
    return ev.resolve_items(rows, t.code_aliases, t.item_changes).select(
        "id", "raw_item", "item_id", "stage", "grade", "subject", "volume", "year", "publisher"
    )


def profile_clients(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Client attributes of every version-2 raw event."""
    t = Tables(spark, tables_dir)
    rows = t.action_log.where(F.col("log_version") == "2").select("id", "hardware", "os")
    return ev.profile_clients(rows, t.code_aliases).select("id", "dpi", "model", "brand", "os_family", "carrier", "network")


def sample_by_hour(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, seed: int = 42) -> DataFrame:
    """Seeded sample of raw events stratified by hour, 20,000 per million rows."""
    raw = Tables(spark, tables_dir).action_log
    return ev.sample_by_hour(raw, seed=seed).select("hour", "id", "start_time")


def events_as_maps(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every raw event as a map from column name to text."""
    return ev.events_as_maps(Tables(spark, tables_dir).action_log)


def export_event_log(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS,
    start: str = "2026-09-10", end: str = "2026-09-12", out_dir: str | None = None,
) -> DataFrame:
    """Raw events strictly between ``start`` and ``end`` (00:00 UTC) written back
    as log text, one folder per load day; returns the written lines."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    path = f"{root}/exported_log/range={start}_{end}"
    el.write_lines(el.export_event_log(t.action_log, day_ms(start), day_ms(end)), path)
    text = el.read_event_text(spark, path)
    return text.select("put_date", F.col("value").alias("line"))


def history_sample_export(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Hour-stratified sample of the whole history written as raw log text, one
    folder per UTC event day; returns (event_day, line) read back."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    sample = ev.sample_by_hour(t.action_log, seed=seed)
    day = F.date_format(utc_date(F.col("start_time")), "yyyyMMdd")
    lines = el.event_lines(sample.withColumn("event_day", day), "event_day")
    path = f"{root}/history_sample"
    el.write_lines(lines, path, "event_day")
    text = el.read_event_text(spark, path, "event_day")
    return text.select("event_day", F.col("value").alias("line"))


def event_volume(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Row counts by event hour, event day and load day for the raw log and the
    clean fact of the whole history, to reconcile the two layers."""
    t = Tables(spark, tables_dir)
    raw = t.action_log.select("start_time", "put_date").withColumn("layer", F.lit("raw"))
    cln = clean(t, s.history_start, s.history_end, s, columns=["start_time", "put_date"]).withColumn("layer", F.lit("clean"))
    rows = raw.unionByName(cln)
    st = F.col("start_time")
    load_ts = F.timestamp_seconds(F.unix_date(load_date(F.col("put_date"))).cast("long") * 86400)
    buckets = F.array(
        F.struct(F.lit("hour").alias("grain"), utc_hour_start(st).alias("bucket")),
        F.struct(F.lit("day").alias("grain"), utc_day_start(st).alias("bucket")),
        F.struct(F.lit("load").alias("grain"), load_ts.alias("bucket")),
    )
    tagged = rows.select("layer", F.explode(buckets).alias("_b")).select("layer", "_b.grain", "_b.bucket")
    tagged = tagged.where(F.col("bucket").isNotNull() | (F.col("grain") == "load"))
    return tagged.groupBy("grain", "bucket", "layer").agg(F.count(F.lit(1)).alias("rows"))
