"""People behind devices and accounts: identity, retention, audience over time, use per organisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.graph import components


def is_account(user: Column) -> Column:
    """Whether an account column names an account: NULL, ``''`` and the text ``null`` are guests."""
    return F.coalesce(~F.lower(user).isin("", "null"), F.lit(False))


def visitor_identity(lifetime: DataFrame) -> DataFrame:
    """Persons: accounts and devices linked by use, over any number of steps.

    Returns one row per account and device with its person, named by the
    smallest account id, or by the device id where only guests used it, and the
    person's number of members.
    """
    # Accounts sort before devices, so the smallest member names the person.
    account = F.when(is_account(F.col("active_user")), F.concat(F.lit("a"), "active_user"))
    pairs = lifetime.select(account.alias("a"), F.concat(F.lit("d"), "device_id").alias("b")).distinct()
    linked = components(pairs.where("a IS NOT NULL"))
    members = pairs.select(F.col("b").alias("node")).distinct().join(linked, "node", "full")
    members = members.withColumn("root", F.coalesce("root", "node"))
    sizes = members.groupBy("root").agg(F.count("*").alias("members"))
    return members.join(sizes, "root").select(
        F.when(F.col("node").startswith("a"), "account").otherwise("device").alias("member_type"),
        F.substring("node", 2, 1 << 30).alias("member_id"),
        F.substring("root", 2, 1 << 30).alias("person_id"),
        "members",
    )


def visitor_retention(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Devices of each first week that come back in every later week up to ``last_day``'s.

    ``daily`` holds (product_id, device_id, event_date), repeated or not. Weeks
    start on Monday. Weeks in which nobody came back have a row with 0.
    """
    week = F.date_trunc("week", "event_date").cast("date")
    # At most one entry per week of the period for each device.
    devices = daily.groupBy("product_id", "device_id").agg(F.collect_set(week).alias("weeks"))
    devices = devices.withColumn("cohort_week", F.array_min("weeks"))
    number = F.explode(F.transform("weeks", lambda w: (F.datediff(w, F.col("cohort_week")) / 7).cast("int")))
    keys = ["product_id", "cohort_week"]
    active = devices.select(*keys, number.alias("week_no")).groupBy(*keys, "week_no").agg(F.count("*").alias("n"))
    cohorts = active.groupBy(*keys).agg(
        F.max(F.when(F.col("week_no") == 0, F.col("n"))).alias("cohort_devices"),
        F.map_from_entries(F.collect_list(F.struct("week_no", "n"))).alias("_by_week"),
    )
    weeks = F.sequence(F.lit(0), F.floor(F.datediff(F.lit(last_day), "cohort_week") / 7).cast("int"))
    out = cohorts.select("*", F.explode(weeks).alias("week_no"))
    out = out.withColumn("active_devices", F.coalesce(F.try_element_at("_by_week", F.col("week_no")), F.lit(0)))
    return out.select(*keys, "week_no", "cohort_devices", "active_devices", percent("active_devices", "cohort_devices").alias("pct"))


def percent(part: str, whole: str) -> Column:
    """100 * part / whole, rounded half up to two places."""
    return F.round(F.col(part).cast("decimal(20,0)") * 100 / F.col(whole).cast("decimal(20,0)"), 2).cast("decimal(5,2)")


def audience_history(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Lifetime devices, events and sessions per product and channel at the end of every day.

    A group has a row for each day from its first active one up to ``last_day``.
    A device counts from its first day in the group.
    """
    keys = ["product_id", "company"]
    per_device = daily.groupBy(*keys, "device_id", "event_date").agg(
        F.sum("action_count").alias("events"), F.sum("session_count").alias("sessions")
    )
    # Only (device, day) rows are ordered, within one device.
    first = Window.partitionBy(*keys, "device_id").orderBy("event_date")
    is_new = F.when(F.row_number().over(first) == 1, 1).otherwise(0)
    per_day = per_device.withColumn("visitors", is_new).groupBy(*keys, "event_date").agg(
        *[F.sum(c).alias(c) for c in ("visitors", "events", "sessions")]
    )
    # From here on there is one row per group and day. A day's totals hold until the group's next active day.
    by_day = Window.partitionBy(*keys).orderBy("event_date")
    totals = [F.sum(c).over(by_day).cast("long").alias(c) for c in ("visitors", "events", "sessions")]
    until = F.coalesce(F.date_sub(F.lead("event_date").over(by_day), 1), F.lit(last_day))
    spans = per_day.select(*keys, "event_date", *totals, until.alias("_until"))
    days = F.explode(F.sequence("event_date", "_until")).alias("count_date")
    return spans.select(*keys, days, "visitors", "events", "sessions")


def organization_usage(organizations: DataFrame, users: DataFrame, visitors: DataFrame, reading: DataFrame) -> DataFrame:
    """Registered and active accounts and reading time per organisation with accounts.

    ``visitors`` and ``reading`` are the period's daily visitors and daily reading
    per account; both belong to an account of the same product and channel.
    """
    keys = ["active_user", "product_id", "company"]
    read = reading.groupBy(*keys).agg(F.sum("dwell_ms").alias("dwell_ms"), F.sum("opens").alias("opens"))
    accounts = users.select(F.col("user_id").alias("active_user"), "product_id", "company", "org_id")
    accounts = accounts.join(visitors.select(*keys).distinct().withColumn("_seen", F.lit(True)), keys, "left").join(read, keys, "left")
    per_org = accounts.groupBy("org_id").agg(
        F.count_distinct("active_user").alias("registered"),
        F.count_distinct(F.when(F.col("_seen"), F.col("active_user"))).alias("active"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("dwell_ms", "opens")],
    )
    names = organizations.select(F.col("id").alias("org_id"), "name", "province", "city")
    return names.join(per_org, "org_id").select(
        "org_id", "name", "province", "city", "registered", "active", percent("active", "registered").alias("active_pct"),
        "dwell_ms", "opens",
    )
