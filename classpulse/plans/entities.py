"""Entity jobs: current state of change logs, regions, organisations, user areas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings, day_ms
from classpulse.functions.frames import current_state as _current_state
from classpulse.functions.frames import top_row_per_key
from classpulse.operators import entities as en
from classpulse.operators.references import RELATIONS, check_relation
from classpulse.plans.common import warehouse_root
from classpulse.plans.visitors import places_through
from classpulse.session import materialize
from classpulse.sources import landing
from classpulse.sources.sinks import publish_snapshot, write_table
from classpulse.sources.tables import CDC_COLUMNS, CHANGE_LOG_COLUMNS, Tables

USER_COLUMNS = ["user_id", "product_id", "company", "org_id", "first_access_time", "country", "province", "city", "row_timestamp"]


def users_as_of(t: Tables, s: RunSettings) -> DataFrame:
    return en.current_users(t.user_changes, s.day_key, s.partner_channel, s.partner_product)


def org_dim(t: Tables, s: RunSettings) -> DataFrame:
    return en.organization_dim(t.org_changes, en.flatten_regions(t.region_changes, s.live_statuses), s.home_country)


def user_area_of(t: Tables, s: RunSettings, lifetime: DataFrame | None = None) -> DataFrame:
    lifetime = places_through(t, s.day, s) if lifetime is None else lifetime
    return en.user_area(lifetime, users_as_of(t, s), org_dim(t, s), s.home_country)


def dominant_area_of(t: Tables, s: RunSettings, lifetime: DataFrame | None = None) -> DataFrame:
    return en.dominant_area(user_area_of(t, s, lifetime))


def current_state(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Current live row per item id from the item change log."""
    t = Tables(spark, tables_dir)
    return _current_state(t.item_changes, ["id"], s.live_statuses).select(
        "id", "name", "stage", "grade", "subject", "s_state", "row_timestamp"
    )


def current_users(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Current accounts as of the run day; the snapshot is written to its own dated folder."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    return publish_snapshot(users_as_of(t, s), f"{root}/current_users", s.day).select(*USER_COLUMNS)


def flatten_regions(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Province, city and district rows of the current region hierarchy."""
    return en.flatten_regions(Tables(spark, tables_dir).region_changes, s.live_statuses)


def organization_dim(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Current organisations with their region names."""
    return org_dim(Tables(spark, tables_dir), s)


def published_items(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Current items in published state."""
    return en.published_items(Tables(spark, tables_dir).item_changes, s.published_state)


def user_area(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Signed-in home-country devices located by visits, account and organisation."""
    return user_area_of(Tables(spark, tables_dir), s)


def dominant_area(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Each account's most frequent area per product."""
    return dominant_area_of(Tables(spark, tables_dir), s)


def read_change_log(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every account change-log row loaded up to the run day, with its numeric version."""
    rows = en.read_change_log(Tables(spark, tables_dir).user_changes, s.day_key)
    return rows.select("user_id", "row_timestamp", "version", "row_status", "put_date")


# Target account schema and how each account source fills it (SQL expressions; '' = empty).
ACCOUNT_TARGET = ["user_id", "product_id", "company", "display_name", "phone", "email", "org_id", "registered_ms", "source"]
DIRECT_MAPPING = [
    ("user_id", "user_id"), ("product_id", "product_id"), ("company", "company"),
    ("display_name", "coalesce(nullif(real_name, ''), nullif(nick_name, ''), reg_name)"),
    ("phone", "phone"), ("email", "email"), ("org_id", "org_id"), ("registered_ms", "first_access_time"),
    ("source", "'direct'"),
]
TENANT_MAPPING = [
    ("user_id", "split_part(user_id, '_', 2)"), ("product_id", "product_id"), ("company", "company"),
    ("display_name", "coalesce(nullif(nick_name, ''), reg_name)"), ("phone", ""), ("email", "email"),
    ("org_id", "org_id"), ("registered_ms", "first_access_time"), ("source", "split_part(user_id, '_', 1)"),
]


def conform_user_sources(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Account rows from the direct and the tenant-prefixed sources of the account
    change log, brought to one schema by their ordered mappings."""
    users = Tables(spark, tables_dir).user_changes.where(F.col("put_date") <= s.day_key)
    tenant = F.col("user_id").contains("_")
    return en.conform_sources([(users.where(~tenant), DIRECT_MAPPING), (users.where(tenant), TENANT_MAPPING)])


def source_snapshot_landing(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Land today's full copy of the item table (its current state) as a versioned
    change log, then read the landed log back with its declared schema."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    cols = CHANGE_LOG_COLUMNS["item_changes"]
    current = _current_state(t.item_changes, ["id"], s.live_statuses).select(*cols)
    rows = landing.snapshot_to_change_log(current, day_ms(s.day), s.day_key)
    path = f"{root}/landed_items"
    landing.write_change_log(rows, path)
    return landing.read_change_log(spark, path, cols, s.day_key)


#: Day on which the full copy of the business tables is taken.
HISTORY_VERSION_DAY = "2026-10-01"


def account_history(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Organisation and area of every account over time, to join facts as of any moment."""
    changes = Tables(spark, tables_dir).user_changes
    changes = en.account_changes(changes, s.day_key, s.partner_channel, s.partner_product)
    return en.validity_intervals(changes, en.ACCOUNT_KEYS, ["org_id", "country", "province", "city"], s.live_statuses)


def order_history_landing(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Land orders, order lines and resources in full as the bootstrap load of their change logs.

    Orders and lines are stored by month and resources by the last digit of their
    id; rows without either have a shard of their own. A rerun replaces the load.
    Returns the three landed logs read back.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    sources = {
        "header": (t.order_changes, landing.month_shard(F.col("pay_time"))),
        "line": (t.order_line_changes, landing.month_shard(F.col("start_time"))),
        "resource": (t.resource_changes, landing.digit_shard(F.col("id"))),
    }
    landed = []
    for name, (log, shard) in sources.items():
        table = log.drop(*CDC_COLUMNS)
        rows = landing.snapshot_to_change_log(table, day_ms(HISTORY_VERSION_DAY)).withColumn("shard", shard)
        stored = landing.land_full_load(rows, f"{root}/landed_{name}s")
        landed.append(stored.select(F.lit(name).alias("source"), "shard", "id", *CDC_COLUMNS))
    return landed[0].unionByName(landed[1]).unionByName(landed[2])


def check_references(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Per relation between the business tables: live rows checked, and those whose parent is missing or deleted.

    The rows with a missing or deleted parent are stored apart, in the table ``broken_references``.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    checked = [check_relation(r, getattr(t, r.table), getattr(t, r.parent), s.live_statuses) for r in RELATIONS]
    checked = materialize(reduce(DataFrame.unionByName, checked))
    write_table(checked.where("problem is not null"), f"{root}/broken_references")
    counts = checked.groupBy("relation").agg(
        F.count("*").alias("checked"), F.count_if(F.col("problem") == "missing").alias("missing"),
        F.count_if(F.col("problem") == "deleted").alias("deleted"),
    )
    names = spark.createDataFrame([(r.name,) for r in RELATIONS], "relation string")
    return names.join(counts, "relation", "left").na.fill(0)


def exercise_results(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Finished exercises and points reached per item and chapter, to find chapters that are too hard."""
    landed = Tables(spark, tables_dir).answer_log
    return en.exercise_results(top_row_per_key(landed, ["id"], [F.col("put_date")]))


def product_dim(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Product codes seen in the event log, with their parent code."""
    raw = Tables(spark, tables_dir).action_log.select("product_id", "company")
    raw = raw.withColumn(
        "product_id", F.when(F.col("company") == s.partner_channel, F.lit(s.partner_product)).otherwise(F.col("product_id"))
    )
    return en.product_dim(raw)


def channel_dim(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Every present or former code of the distribution channels with the channel's name."""
    channels = Tables(spark, tables_dir).code_names.where(F.col("kind") == "channel")
    return en.channel_dim(channels).select(F.col("key").alias("company"), F.col("name").alias("company_name"))


def answer_records(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Exercise answers with typed values, each as it was last marked."""
    landed = Tables(spark, tables_dir).answer_log
    return en.answer_records(top_row_per_key(landed, ["id"], [F.col("put_date")]))
