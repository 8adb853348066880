"""The daily warehouse run: clean once, then every daily job from stored tables.

``run_day`` builds the clean event fact of the run day D once and writes it;
the visitor, account, item, web, audience and sales jobs then read that
stored partition, and each lifetime table is merged from the snapshot of D-1
when the warehouse holds one (otherwise it is bootstrapped from the history).
Every table is replaced only for D, so rerunning a day, or resuming after a
failure, gives the same warehouse.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.plans import audience, conversion, events, items, resources, sales, visitors, web
from classpulse.plans.common import on_day, warehouse_root
from classpulse.sources.sinks import path_exists


def _previous(spark: SparkSession, root: str, table: str, day: str) -> str | None:
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    path = f"{root}/{table}/snapshot_day={before}"
    return path if path_exists(spark, f"{path}/_SUCCESS") else None


def run_day(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> dict[str, str]:
    """Run every daily job for ``s.day``; returns the written table folders by name."""
    root = out_dir or warehouse_root(spark, tables_dir)
    events.clean_events_daily(spark, tables_dir, s, out_dir=root).count()
    clean_day = on_day(spark.read.parquet(f"{root}/clean_events"), s.day)

    visitors.sessions_and_visitors_daily(
        spark, tables_dir, s, previous_snapshot=_previous(spark, root, "visitor_lifetime", s.day),
        out_dir=root, clean_day=clean_day,
    ).count()
    visitors.account_visitors_daily(spark, tables_dir, s, out_dir=root, clean_day=clean_day).count()
    items.item_usage_daily(
        spark, tables_dir, s, previous_snapshot=_previous(spark, root, "item_user_lifetime", s.day),
        out_dir=root, clean_day=clean_day,
    ).count()

    daily_all = spark.read.parquet(f"{root}/visitor_daily")
    lifetime = spark.read.parquet(f"{root}/visitor_lifetime/snapshot_day={s.day}")
    web.web_traffic_reports(
        spark, tables_dir, s, out_dir=root, clean_day=clean_day,
        sessions_day=on_day(spark.read.parquet(f"{root}/device_sessions"), s.day),
        daily_day=on_day(daily_all, s.day),
    ).count()
    audience.audience_reports_daily(spark, tables_dir, s, out_dir=root, daily_history=daily_all, lifetime=lifetime).count()
    sales.sales_reports(spark, tables_dir, s, out_dir=root, lifetime=lifetime).count()
    resources.content_inventory_reports(spark, tables_dir, s, out_dir=root).count()
    resources.resource_use_daily(
        spark, tables_dir, _previous(spark, root, "resource_usage_lifetime", s.day), s, out_dir=root, clean_day=clean_day
    )
    conversion.registration_reports(spark, tables_dir, s, out_dir=root, lifetime=lifetime)
    names = [
        "clean_events", "device_sessions", "visitor_daily", "visitor_lifetime", "new_visitors", "account_sessions",
        "item_sessions", "item_daily", "item_user_daily", "item_user_lifetime", "new_item_users", "item_downloads",
        "resolution_counts", "browser_counts", "visit_frequency", "visit_depth", "unique_ips", "traffic_ratios",
        "audience_daily", "audience_total", "audience_since", "audience_new", "active_accounts",
        "order_lines", "sales_fact", "sales_daily", "sales_by_item", "buyer_counts", "sales_by_area", "sales_cube",
        "platform_catalog", "library_catalog", "platform_inventory", "library_inventory", "inventory_summary",
        "resource_usage_daily", "resource_usage_lifetime", "new_registrations", "registered_total", "purchase_conversion",
    ]
    return {n: f"{root}/{n}" for n in names if path_exists(spark, f"{root}/{n}")}


def replay(spark: SparkSession, tables_dir: str, first: str, last: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> dict[str, str]:
    """Run the days ``first`` .. ``last`` in order (a backfill); each day's
    lifetime tables merge from the day before."""
    out: dict[str, str] = {}
    day = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    while day <= end:
        out = run_day(spark, tables_dir, s.with_day(day.isoformat()), out_dir)
        day += dt.timedelta(days=1)
    return out


#: Tables that the day's report lists, by the column or folder that holds their day.
REPORTED = {
    "event_date": ["clean_events", "device_sessions", "visitor_daily", "new_visitors", "item_daily", "resource_usage_daily"],
    "snapshot_day": ["visitor_lifetime", "item_user_lifetime", "resource_usage_lifetime", "sales_fact"],
    "report_day": [
        "audience_daily", "audience_total", "active_accounts", "new_registrations", "registered_total",
        "purchase_conversion", "sales_daily",
    ],
}


def warehouse_day_run(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Run the whole warehouse for the run day and report how many rows each main table holds for it.

    The run has a warehouse of its own, so that it starts without stored tables
    and builds the history that the day needs; a rerun replaces the day.
    """
    root = out_dir or f"{warehouse_root(spark, tables_dir)}/day_run"
    run_day(spark, tables_dir, s, root)
    counts = [
        # A day without rows leaves an empty folder, whose schema cannot be inferred.
        spark.read.schema("_any int").parquet(f"{root}/{name}/{by}={s.day}")
        .agg(F.count("*").alias("rows"))
        .select(F.lit("clean_events_daily" if name == "clean_events" else name).alias("table_name"), "rows")
        for by, names in REPORTED.items()
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


__all__ = ["run_day", "replay", "warehouse_day_run"]
