"""Web traffic reports and activity histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.client import kv
from classpulse.functions.timeutil import iso_week

AREA = ["product_id", "company", "province", "city"]


def resolution_counts(clean: DataFrame) -> DataFrame:
    """Events per (product, channel, day, resolution); missing and ``null`` dropped."""
    dpi = kv(F.col("hardware"), "dpi")
    rows = clean.withColumn("dpi", dpi).where(F.col("hardware").isNotNull() & F.col("dpi").isNotNull() & (F.col("dpi") != "null"))
    return rows.groupBy("product_id", "company", "event_date", "dpi").agg(F.count(F.lit(1)).alias("events"))


def browser_counts(clean: DataFrame) -> DataFrame:
    """Events per (product, channel, day, browser); the text from the first ``.``
    through the last ``_`` collapses to ``_`` (``Chrome 70.0.1_64`` → ``Chrome 70_64``)."""
    soft = F.col("soft")
    b = kv(soft, "b-type")
    browser = F.regexp_replace(b, r"\..*_", "_")
    rows = clean.where(soft.isNotNull() & (soft != "") & (soft != "null")).withColumn("browser", browser).where(
        F.col("browser").isNotNull()
    )
    return rows.groupBy("product_id", "company", "event_date", "browser").agg(F.count(F.lit(1)).alias("events"))


def _band(value: Column, uppers: Sequence[int], labels: str) -> Column:
    expr = None
    for hi, lab in zip(uppers, labels):
        expr = F.when(value <= hi, F.lit(lab)) if expr is None else expr.when(value <= hi, F.lit(lab))
    return expr.otherwise(F.lit(labels[len(uppers)]))


def visit_frequency(sessions: DataFrame) -> DataFrame:
    """Visitors per area by number of sessions that day (A=1 .. D=4, E more);
    a visitor is the account, or the device for guests."""
    acct = F.col("active_user")
    visitor = F.when(acct.isNotNull() & (acct != ""), acct).otherwise(F.col("device_id"))
    per = sessions.withColumn("_visitor", visitor).groupBy(*AREA, "_visitor").agg(F.count(F.lit(1)).alias("_n"))
    return per.withColumn("band", _band(F.col("_n"), [1, 2, 3, 4], "ABCDE")).groupBy(*AREA, "band").agg(
        F.count(F.lit(1)).alias("visitors")
    )


def visit_depth(sessions: DataFrame) -> DataFrame:
    """Sessions per area by events per session: A ≤2, B ≤5, C ≤9, D ≤15, E more."""
    rows = sessions.withColumn("band", _band(F.col("action_count"), [2, 5, 9, 15], "ABCDE"))
    return rows.groupBy(*AREA, "band").agg(F.count(F.lit(1)).alias("sessions"))


def unique_ips(daily: DataFrame) -> DataFrame:
    """Distinct client address strings per area (each visitor's latest of the day)."""
    return daily.groupBy(*AREA).agg(F.count_distinct("remote_addr").alias("addresses"))


def traffic_ratios(audience: DataFrame) -> DataFrame:
    """Sessions per visitor, events per visitor and events per session, rounded
    half up to integers after regrouping by area; NULL on a zero divisor."""
    g = audience.groupBy(*AREA).agg(
        F.sum("visitors").alias("v"), F.sum("events").alias("e"), F.sum("sessions").alias("s")
    )

    def ratio(a: str, b: str) -> Column:
        q = F.try_divide(F.col(a).cast("decimal(20,0)"), F.col(b).cast("decimal(20,0)"))
        return F.round(q, 0).cast("long")

    return g.select(
        *AREA, ratio("s", "v").alias("sessions_per_visitor"), ratio("e", "v").alias("events_per_visitor"),
        ratio("e", "s").alias("events_per_session"),
    )


def activity_counts(clean: DataFrame, grains: Sequence[str] = ("day", "month")) -> DataFrame:
    """Events per (grain, period, product, account, device, area); ``day`` periods
    are event days, ``month`` periods their first day."""
    periods = {"day": F.col("event_date"), "month": F.trunc("event_date", "month")}
    tags = F.array(*[F.struct(F.lit(g).alias("grain"), periods[g].alias("period")) for g in grains])
    rows = clean.select(
        "product_id", "active_user", "device_id", "country", "province", "city", "district", F.explode(tags).alias("_p")
    ).select("*", "_p.grain", "_p.period").drop("_p")
    keys = ["grain", "period", "product_id", "active_user", "device_id", "country", "province", "city", "district"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


HISTOGRAM_EDGES = (2, 5, 8, 10, 20, 40, 60, 80)


def activity_histogram(clean: DataFrame, edges: Sequence[int] = HISTOGRAM_EDGES) -> DataFrame:
    """Devices and events per (grain, period, product, band): each device's events
    are totalled per period first, then banded A (<2) .. I (otherwise)."""
    hour_of_day = F.floor(F.pmod(F.col("start_time"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("string")
    periods = {
        "hour": F.concat(F.col("event_date").cast("string"), F.lit(" "), F.lpad(hour_of_day, 2, "0"), F.lit(":00")),
        "day": F.col("event_date").cast("string"),
        "week": iso_week(F.col("event_date")),
        "month": F.date_format("event_date", "yyyy-MM"),
    }
    tags = F.array(*[F.struct(F.lit(g).alias("grain"), p.alias("period")) for g, p in periods.items()])
    rows = clean.select("product_id", "device_id", F.explode(tags).alias("_p")).select(
        "product_id", "device_id", "_p.grain", "_p.period"
    )
    per_dev = rows.groupBy("grain", "period", "product_id", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    band = None
    for edge, lab in zip(edges, "ABCDEFGHI"):
        band = F.when(F.col("_n") < edge, F.lit(lab)) if band is None else band.when(F.col("_n") < edge, F.lit(lab))
    band = band.otherwise(F.lit("ABCDEFGHI"[len(edges)]))
    return per_dev.withColumn("band", band).groupBy("grain", "period", "product_id", "band").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_n").cast("long").alias("events")
    )


def visitor_geography(activity: DataFrame, home_country: str) -> DataFrame:
    """Count of activity rows per (grain, period, product, area) for home-country
    rows with a product."""
    p = F.col("product_id")
    rows = activity.where((F.col("country") == home_country) & p.isNotNull() & (p != ""))
    return rows.groupBy("grain", "period", "product_id", "country", "province", "city", "district").agg(
        F.count(F.lit(1)).alias("rows")
    )
