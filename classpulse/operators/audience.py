"""Audience and engagement reports over sessions and visitors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.config import add_months, day_ms, iso_week_label
from classpulse.functions.frames import grouping_sets, subsets

AREA = ["country", "province", "city"]


def _audience(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct("device_id").alias("visitors"),
        F.sum("action_count").cast("long").alias("events"),
        F.sum("session_count").cast("long").alias("sessions"),
    )


def audience_daily(daily: DataFrame) -> DataFrame:
    """Per (product, channel, area, district, day): distinct devices, events, sessions."""
    return _audience(daily, ["product_id", "company", *AREA, "district", "event_date"])


def audience_total(lifetime: DataFrame) -> DataFrame:
    """Lifetime audience per (product, channel, latest area)."""
    return _audience(lifetime, ["product_id", "company", *AREA])


def audience_since(lifetime: DataFrame, cutoff_ms: int) -> DataFrame:
    """Lifetime audience of visitors last seen strictly after ``cutoff_ms``.
    Events and sessions stay lifetime totals."""
    return audience_total(lifetime.where(F.col("last_access_time") > cutoff_ms))


def audience_new(new_visitors: DataFrame) -> DataFrame:
    """Audience measures over the visitors new on the run day."""
    return audience_total(new_visitors)


def period_audience(
    daily: DataFrame, lifetime: DataFrame, periods: Sequence[tuple[str, dt.date, dt.date]]
) -> DataFrame:
    """Active, new and signed-in devices per (period, product, channel, country, province).

    ``periods`` holds (type, start, end) with half-open bounds. Activity comes
    from the daily rows inside the period, so backfills see every visitor; a
    device is new when its lifetime first access falls in the period.

    Rows are tagged with the periods holding them (no filter, so the daily
    input stays one shared subplan) and both inputs are counted in one
    aggregation instead of being joined.
    """
    keys = ["product_id", "company", "country", "province"]

    def tags(inside) -> Column:
        found = [
            F.when(inside(start, end), F.struct(F.lit(ptype).alias("period_type"), F.lit(start).alias("period_start")))
            for ptype, start, end in periods
        ]
        return F.explode(F.array_compact(F.array(*found))).alias("_p")

    day = F.col("event_date")
    first = F.col("first_access_time")
    d = daily.select(
        *keys, "device_id", F.lit("d").alias("_src"),
        (F.coalesce(F.col("active_user"), F.lit("")) != "").alias("_signed"),
        tags(lambda a, b: (day >= F.lit(a)) & (day < F.lit(b))),
    )
    lt = lifetime.select(
        *keys, "device_id", F.lit("l").alias("_src"), F.lit(False).alias("_signed"),
        tags(lambda a, b: (first >= day_ms(a)) & (first < day_ms(b))),
    )
    rows = d.unionByName(lt).select("_p.period_type", "_p.period_start", *keys, "device_id", "_src", "_signed")
    src = F.col("_src")
    return rows.groupBy("period_type", "period_start", *keys).agg(
        F.count_distinct(F.when(src == "d", F.col("device_id"))).alias("active"),
        F.count_distinct(F.when(src == "l", F.col("device_id"))).alias("new"),
        F.count_distinct(F.when((src == "d") & F.col("_signed"), F.col("device_id"))).alias("signed_in"),
    )


def active_accounts(daily: DataFrame, day: str) -> DataFrame:
    """Distinct non-empty accounts per (window, product, channel, country, province).

    Windows on the last access time, bounds at 00:00 UTC and inclusive:
    ``30d`` [D-30d, D], ``6m`` [D-6 months, D], ``1d`` [D, D+1d]. Each row is
    tagged with the windows holding it, so no join with a window table.
    """
    d = dt.date.fromisoformat(day)
    windows = [
        ("30d", day_ms(d - dt.timedelta(days=30)), day_ms(d)),
        ("6m", day_ms(add_months(d, -6)), day_ms(d)),
        ("1d", day_ms(d), day_ms(d + dt.timedelta(days=1))),
    ]
    t = F.col("last_access_time")
    labels = F.array(*[F.when(t.between(lo, hi), F.lit(name)) for name, lo, hi in windows])
    acct = F.col("active_user")
    rows = daily.where(acct.isNotNull() & (acct != "")).select(
        F.explode(F.array_compact(labels)).alias("window"), "product_id", "company", "country", "province", "active_user",
    )
    return rows.groupBy("window", "product_id", "company", "country", "province").agg(
        F.count_distinct("active_user").alias("accounts")
    )


def _device_engagement(sessions: DataFrame) -> DataFrame:
    dev = F.col("device_id")
    s = sessions.where(dev.isNotNull() & (dev != "") & (dev != "null"))
    return s.groupBy("product_id", "company", "province", "device_id").agg(
        F.sum("launch_count").cast("long").alias("launches"),
        F.sum("launch_used_time").cast("long").alias("seconds"),
        F.max(F.coalesce(F.col("active_user"), F.lit("")) != "").alias("_member"),
    ).withColumn("member_type", F.when(F.col("_member"), F.lit("member")).otherwise(F.lit("guest"))).drop("_member")


def engagement_summary(sessions: DataFrame, day: str) -> DataFrame:
    """Launches, devices and active seconds by (product, member type) over every
    subset of {channel, province}, with per-device and per-launch ratios."""
    dev = _device_engagement(sessions)
    cols = ["product_id", "member_type", "company", "province"]
    sets = [["product_id", "member_type", *sub] for sub in subsets(["company", "province"])]
    out = grouping_sets(
        dev, cols, sets,
        [F.sum("launches").cast("long").alias("launches"), F.count_distinct("device_id").alias("devices"),
         F.sum("seconds").cast("long").alias("seconds")],
    )
    return out.select(
        *cols, "gid", "launches", "devices", "seconds",
        F.round(F.try_divide(F.col("launches").cast("double"), F.col("devices")), 2).alias("per_device_launches"),
        F.round(F.try_divide(F.col("seconds").cast("double"), F.col("devices")), 2).alias("per_device_seconds"),
        F.round(F.try_divide(F.col("seconds").cast("double"), F.col("launches")), 2).alias("per_launch_seconds"),
        F.lit(iso_week_label(day)).alias("iso_week"),
    )


# Default band edges (lower bounds, inclusive) for total seconds and seconds per launch.
SECOND_EDGES = (0, 60, 300, 600, 1800, 3600)
PER_LAUNCH_EDGES = (0, 30, 60, 180, 300, 600)


def band(value, edges: Sequence[int], prefix: str = ""):
    """Label ``[lo, hi)`` bands from sorted lower edges; the last band is open (``lo+``)."""
    expr = None
    for i in range(len(edges) - 1, -1, -1):
        lo = edges[i]
        label = f"{prefix}{lo}+" if i == len(edges) - 1 else f"{prefix}{lo}-{edges[i + 1]}"
        cond = value >= lo
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def engagement_distribution(
    sessions: DataFrame,
    second_edges: Sequence[int] = SECOND_EDGES,
    per_launch_edges: Sequence[int] = PER_LAUNCH_EDGES,
) -> DataFrame:
    """Devices bucketed three ways: launches (1..5 exact, then ``5+``), total active
    seconds and rounded seconds per launch, over (product, member type) × every
    subset of {channel, province}: 3 × 4 grouping sets. Per bucket: distinct
    devices, launch sum, rounded mean seconds per device and per launch."""
    dev = _device_engagement(sessions)
    per_launch = F.round(F.try_divide(F.col("seconds").cast("double"), F.col("launches")))
    dims = {
        "launches": F.when(F.col("launches") > 5, F.lit("5+")).otherwise(F.col("launches").cast("string")),
        "seconds": band(F.col("seconds"), second_edges),
        "per_launch": band(F.coalesce(per_launch, F.lit(0.0)), per_launch_edges),
    }
    rows = dev.select(
        "*", F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("bucket")) for k, v in dims.items()])).alias("_d")
    ).select("*", "_d.dimension", "_d.bucket").drop("_d")
    cols = ["dimension", "bucket", "product_id", "member_type", "company", "province"]
    sets = [["dimension", "bucket", "product_id", "member_type", *sub] for sub in subsets(["company", "province"])]
    out = grouping_sets(
        rows, cols, sets,
        [F.count_distinct("device_id").alias("devices"), F.sum("launches").cast("long").alias("launches"),
         F.sum("seconds").cast("long").alias("seconds")],
    )
    return out.withColumn(
        "mean_seconds", F.round(F.try_divide(F.col("seconds").cast("double"), F.col("devices")))
    ).withColumn("mean_launch_seconds", F.round(F.try_divide(F.col("seconds").cast("double"), F.col("launches"))))


ATTRIBUTES = ("dpi", "brand", "model", "os_family", "carrier", "network")
MAJOR_CARRIERS = ("SKYLINK", "TELLUS", "ORBIT")


def top_client_attributes(profiled: DataFrame, k: int = 10, carriers: Sequence[str] = MAJOR_CARRIERS) -> DataFrame:
    """Top ``k`` values of each client attribute by distinct devices per
    (attribute, product, channel, country, province). Minor carriers fold to
    ``OTHER`` before counting; ties go to the smaller value, NULL last."""
    carrier = F.when(F.col("carrier").isin(list(carriers)), F.col("carrier")).when(
        F.col("carrier").isNotNull(), F.lit("OTHER")
    )
    p = profiled.withColumn("carrier", carrier)
    rows = p.select(
        "product_id", "company", "country", "province", "device_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("_a"),
    ).select("*", "_a.attribute", "_a.value").drop("_a")
    keys = ["attribute", "product_id", "company", "country", "province"]
    counted = rows.groupBy(*keys, "value").agg(F.count_distinct("device_id").alias("devices"))
    w = Window.partitionBy(*keys).orderBy(F.col("devices").desc(), F.col("value").asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def client_combinations(profiled: DataFrame) -> DataFrame:
    """Event count per (product, province, day, OS family, resolution, model, carrier, network)."""
    keys = ["product_id", "province", "event_date", "os_family", "dpi", "model", "carrier", "network"]
    return profiled.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


def approx_audience_daily(clean: DataFrame, home_country: str, rsd: float = 0.02) -> DataFrame:
    """Distinct devices per (product, province, day) by HyperLogLog++ (relative
    standard deviation ``rsd``) and exact event counts; fixed memory per group."""
    dev = F.col("device_id")
    rows = clean.where(F.col("country") == home_country)
    return rows.groupBy("product_id", "province", "event_date").agg(
        F.approx_count_distinct(F.when(dev.isNotNull() & (dev != ""), dev), rsd).alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )
