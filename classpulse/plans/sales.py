"""Sales jobs: the order fact, its enrichment and the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.functions.frames import current_state
from classpulse.functions.timeutil import text_day
from classpulse.operators import sales as sa
from classpulse.operators.events import resolve_items
from classpulse.plans.common import clean, warehouse_root
from classpulse.plans.entities import account_history, dominant_area_of, user_area_of
from classpulse.session import materialize
from classpulse.sources.sinks import publish_day, publish_snapshot
from classpulse.sources.tables import Tables

ORDER_LINE_COLUMNS = [
    "app_id", "app_order_id", "line_id", "user_id", "item_id", "channel", "s_state", "quantity",
    "create_day", "pay_day", "grant_type",
]


def lines_of(t: Tables, s: RunSettings) -> DataFrame:
    return sa.order_lines(t.order_changes, t.order_line_changes, s.day_key)


def fact_of(t: Tables, s: RunSettings) -> DataFrame:
    return sa.sales_fact(lines_of(t, s), dominant_area_of(t, s), t.item_changes)


def order_lines(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Order line fact from the current headers and lines as of the run day."""
    return lines_of(Tables(spark, tables_dir), s)


def sales_fact(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Order lines with buyer area, subject and grade."""
    return fact_of(Tables(spark, tables_dir), s).select(
        "app_id", "app_order_id", "line_id", "user_id", "country", "province", "subject", "grade"
    )


def sales_by_item(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Buyers and quantity per item by grant type or pay month."""
    return sa.sales_by_item(fact_of(Tables(spark, tables_dir), s))


def buyer_counts(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Distinct buyers per app and channel, alone and by subject, grade or month."""
    return sa.buyer_counts(fact_of(Tables(spark, tables_dir), s))


def sales_by_area(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Buyers and quantity per province with optional subject/grade and month."""
    return sa.sales_by_area(fact_of(Tables(spark, tables_dir), s))


def sales_daily(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Buyers and quantity per province of lines paid on the run day."""
    return sa.sales_daily(fact_of(Tables(spark, tables_dir), s), s.day)


def sales_cube(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Buyers and quantity over the fifteen sales grouping sets."""
    return sa.sales_cube(materialize(fact_of(Tables(spark, tables_dir), s)))  # read twice


def cumulative_buyers(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Distinct buyers of orders created up to the run day, per dominant area."""
    t = Tables(spark, tables_dir)
    return sa.cumulative_buyers(lines_of(t, s), dominant_area_of(t, s), s.day)


def tracking_coverage(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Buyers per app and pay month, and how many appear in the event data."""
    t = Tables(spark, tables_dir)
    return sa.tracking_coverage(lines_of(t, s), user_area_of(t, s))


def revenue_by_month(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Money paid and refunded per application, channel and month of payment."""
    return sa.revenue_by_month(sa.current_orders(Tables(spark, tables_dir).order_changes, s.day_key, ["110", "130"]))


def buyer_at_payment(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Each paid order with its buyer's organisation and area at that time, so that later moves don't rewrite past sales."""
    orders = sa.current_orders(Tables(spark, tables_dir).order_changes, s.day_key, ["110"])
    return sa.buyer_at_payment(orders, account_history(spark, tables_dir, s))


def item_activation(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """How many of the accounts that bought or were granted an item have opened it since."""
    t = Tables(spark, tables_dir)
    bought = lines_of(t, s).where(F.col("s_state") == "110").select("user_id", "item_id", F.col("pay_day").alias("day"))
    grants = current_state(t.entitlement_changes, ["id"], ["1"], s.day_key).where(F.col("s_state") == "110")
    granted = grants.select("user_id", F.col("ctree_id").alias("item_id"), text_day(F.col("s_create_time")).alias("day"))
    openings = [family[0] for family in s.reading_families]
    opened = clean(t, s.history_start, s.day, s, openings, ["event_date", "active_user", "passive_obj"])
    opened = resolve_items(opened, t.code_aliases, t.item_changes)
    opened = opened.select(F.col("active_user").alias("user_id"), "item_id", F.col("event_date").alias("day"))
    held = bought.unionByName(granted).where(F.col("day") <= F.lit(s.run_date))
    return sa.item_activation(held, opened)


def purchase_journey(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """What the buyer of each paid order did in the seven days before paying."""
    t = Tables(spark, tables_dir)
    orders = sa.current_orders(t.order_changes, s.day_key, ["110"])
    columns = ["active_user", "group_id", "start_time"]
    events = clean(t, s.history_start, s.day, s, columns=columns)
    openings = [family[0] for family in s.reading_families]
    opened = clean(t, s.history_start, s.day, s, openings, [*columns, "passive_obj"])
    opened = resolve_items(opened, t.code_aliases, t.item_changes)
    return sa.purchase_journey(orders, lines_of(t, s), events, opened.select("active_user", "item_id", "start_time"))


def sales_reports(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None,
    lifetime: DataFrame | None = None,
) -> DataFrame:
    """Daily sales job for D: stores the order fact and the enriched fact once (as
    snapshots of D), then writes every sales report as a ``report_day``
    partition from the stored fact. Returns the daily sales report. ``lifetime``
    is the visitor lifetime snapshot of D that locates buyers; ``None``
    rebuilds it from the raw log."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    lines = publish_snapshot(lines_of(t, s), f"{root}/order_lines", s.day)
    fact = publish_snapshot(sa.sales_fact(lines, dominant_area_of(t, s, lifetime), t.item_changes), f"{root}/sales_fact", s.day)
    d = F.lit(s.day).cast("date")
    reports = {
        "sales_daily": sa.sales_daily(fact, s.day),
        "sales_by_item": sa.sales_by_item(fact),
        "buyer_counts": sa.buyer_counts(fact),
        "sales_by_area": sa.sales_by_area(fact),
        "sales_cube": sa.sales_cube(fact),
    }
    written = {
        name: publish_day(df.withColumn("report_day", d), f"{root}/{name}", "report_day", s.day)
        for name, df in reports.items()
    }
    return written["sales_daily"].where(F.col("report_day") == d).drop("report_day")


def order_lines_with_entitlements(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, product: str = "11120101", channel: str = "110000006",
) -> DataFrame:
    """The order fact with items granted without an order as lines of quantity one,
    under one product and channel and with the grant's own authorisation type."""
    t = Tables(spark, tables_dir)
    grants = t.entitlement_changes.where(F.col("put_date") <= s.day_key).withColumnRenamed("ctree_id", "item_id")
    return sa.add_entitlements(lines_of(t, s), grants, product, channel, F.col("authorization_way"))
