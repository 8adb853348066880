"""Content jobs: catalogs, resource use and inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import resources as rs
from classpulse.plans.common import clean, on_day, warehouse_root
from classpulse.sources.sinks import publish_day, publish_snapshot, write_snapshot
from classpulse.sources.snapshots import add_day, publish_buckets
from classpulse.sources.tables import Tables


def platform_of(t: Tables) -> DataFrame:
    return rs.platform_catalog(t.resource_changes, t.item_changes)


def library_of(t: Tables) -> DataFrame:
    return rs.library_catalog(t.library_resources, t.library_files, t.code_aliases)


def platform_catalog(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Current platform resources with their current items."""
    return platform_of(Tables(spark, tables_dir))


def library_catalog(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Current library resources with files and chapter items."""
    return library_of(Tables(spark, tables_dir))


def library_asset_catalog(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Current library files, attachments included, with their pushes and items; written as the snapshot of the run day."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    catalog = rs.library_asset_catalog(t.library_resources, t.library_files, t.library_links, t.code_aliases)
    return publish_snapshot(catalog, f"{root}/library_asset_catalog", s.day)


def usage_between(t: Tables, first: str, last: str, s: RunSettings) -> DataFrame:
    columns = [
        "event_date", "action_title", "product_id", "company", "active_user", "device_id", "passive_obj",
        "country", "province", "city", "district",
    ]
    return usage_of(clean(t, first, last, s, s.resource_actions, columns), t, s)


def usage_of(clean_rows: DataFrame, t: Tables, s: RunSettings) -> DataFrame:
    """Daily use of platform resources in clean events."""
    rows = clean_rows.where(F.col("action_title").isin(list(s.resource_actions)) & (F.col("country") == s.home_country))
    return rs.resource_usage_daily(rows, platform_of(t))


def resource_usage_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Daily use of platform resources per account and area on the run day."""
    return usage_between(Tables(spark, tables_dir), s.day, s.day, s)


def resource_usage_lifetime(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, previous_snapshot: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Lifetime use per account and resource through the run day; the snapshot of
    D is written to its own folder. ``previous_snapshot`` (D-1) is merged with D;
    ``None`` bootstraps from the whole history."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    path = f"{root}/resource_usage_lifetime"
    if previous_snapshot is None:
        lifetime = rs.resource_usage_lifetime(usage_between(t, s.history_start, s.day, s))
        lifetime = publish_buckets(lifetime, path, s.day, rs.LIFETIME_KEYS)
    else:
        lifetime = add_day(
            rs.resource_usage_lifetime, usage_between(t, s.day, s.day, s), previous_snapshot, path, s.day, rs.LIFETIME_KEYS
        )
    return lifetime.drop("last_day")


def resource_use_daily(
    spark: SparkSession, tables_dir: str, previous_snapshot: str | None, s: RunSettings = DEFAULTS, out_dir: str | None = None,
    clean_day: DataFrame | None = None,
) -> DataFrame:
    """Daily resource job: writes the use of D as its ``event_date`` partition and the lifetime
    snapshot of D; returns the use of D. ``previous_snapshot`` is the snapshot folder of D-1,
    ``None`` if there is none; ``clean_day`` is the stored clean fact of D."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    today = usage_between(t, s.day, s.day, s) if clean_day is None else usage_of(clean_day, t, s)
    today = on_day(publish_day(today, f"{root}/resource_usage_daily", "event_date", s.day), s.day)
    before = (s.run_date - dt.timedelta(days=1)).isoformat()
    path = f"{root}/resource_usage_lifetime"
    if previous_snapshot is not None:
        add_day(rs.resource_usage_lifetime, today, previous_snapshot, path, s.day, rs.LIFETIME_KEYS)
        return today
    if before >= s.history_start:
        lifetime = rs.resource_usage_lifetime(usage_between(t, s.history_start, before, s).unionByName(today))
    else:
        lifetime = rs.resource_usage_lifetime(today)
    publish_buckets(lifetime, path, s.day, rs.LIFETIME_KEYS)
    return today


def platform_inventory(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Platform files and bytes by item, attributes, type and origin."""
    t = Tables(spark, tables_dir)
    return rs.platform_inventory(platform_of(t), library_of(t), s.library_cutover)


def library_inventory(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Library files and bytes by item, status, category, extension and days."""
    return rs.library_inventory(library_of(Tables(spark, tables_dir)))


def inventory_summary(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Files and bytes per subject, grade and item name."""
    t = Tables(spark, tables_dir)
    return rs.inventory_summary(platform_of(t), t.item_changes)


def content_inventory_reports(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Content job: writes both catalogs as full snapshots of the run day, then the
    platform, library and summary inventories from those snapshots. Returns the
    platform inventory by item, origin and library day."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    platform = publish_snapshot(platform_of(t), f"{root}/platform_catalog", s.day)
    library = publish_snapshot(library_of(t), f"{root}/library_catalog", s.day)
    out = publish_snapshot(rs.platform_inventory(platform, library, s.library_cutover), f"{root}/platform_inventory", s.day)
    write_snapshot(rs.library_inventory(library), f"{root}/library_inventory", s.day)
    write_snapshot(rs.inventory_summary(platform, t.item_changes), f"{root}/inventory_summary", s.day)
    return out.select("tb_id", "origin", "lib_day", "files", "bytes")
