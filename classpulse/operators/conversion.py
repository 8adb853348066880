"""Registration and conversion reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.config import iso_week_label
from classpulse.functions.frames import grouping_sets, subsets
from classpulse.functions.timeutil import load_date, ms_text_date


def registration_day(users: DataFrame) -> DataFrame:
    """Adds ``reg_day``: UTC date of the registration time (epoch ms text)."""
    return users.withColumn("reg_day", ms_text_date(F.col("first_access_time")))


def new_registrations(users: DataFrame, area: DataFrame, day: str) -> DataFrame:
    """Accounts registered on ``day`` by product × optional channel × optional
    (country, province) from their dominant area; week and month labels of the day."""
    reg = registration_day(users).where(F.col("reg_day") == F.lit(day).cast("date"))
    a = area.select(F.col("active_user").alias("_u"), F.col("product_id").alias("_p"), "country", "province")
    j = reg.select("user_id", "product_id", "company").join(
        a, (F.col("user_id") == F.col("_u")) & (F.col("product_id") == F.col("_p")), "left"
    )
    cols = ["product_id", "company", "country", "province"]
    sets = [["product_id"], ["product_id", "company"], ["product_id", "country", "province"], cols]
    out = grouping_sets(j, cols, sets, [F.count_distinct("user_id").alias("registrations")])
    d = dt.date.fromisoformat(day)
    return out.withColumn("iso_week", F.lit(iso_week_label(d))).withColumn("month", F.lit(d.strftime("%Y-%m")))


def registered_total(users: DataFrame, user_area: DataFrame) -> DataFrame:
    """Registered accounts per (product, channel, country, province) and per
    (product, channel); an account counts in every province it was seen in."""
    a = user_area.select(
        F.col("active_user").alias("_u"), F.col("product_id").alias("_p"), F.col("company").alias("_c"),
        "country", "province",
    ).distinct()
    j = users.select("user_id", "product_id", "company").join(
        a, (F.col("user_id") == F.col("_u")) & (F.col("product_id") == F.col("_p")) & (F.col("company") == F.col("_c")), "left"
    )
    cols = ["product_id", "company", "country", "province"]
    return grouping_sets(j, cols, [cols, ["product_id", "company"]], [F.count_distinct("user_id").alias("users")])


def _window_tags(date_col, day: dt.date, windows: Sequence[int]):
    tags = [
        F.when(date_col.between(F.lit(day - dt.timedelta(days=w - 1)), F.lit(day)), F.lit(w)) for w in windows
    ]
    return F.explode(F.array_compact(F.array(*tags)))


def purchase_conversion(users: DataFrame, orders: DataFrame, day: str, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Share of each window's registrants (by product) who also have an order
    loaded in the same window, any app; the order of the two is not checked."""
    d = dt.date.fromisoformat(day)
    reg = registration_day(users).select(
        "user_id", "product_id", _window_tags(F.col("reg_day"), d, windows).alias("window_days")
    )
    span_start = (d - dt.timedelta(days=max(windows) - 1)).strftime("%Y%m%d")
    ordered = orders.where(F.col("put_date").between(span_start, d.strftime("%Y%m%d"))).select(
        F.col("user_id").alias("_u"), _window_tags(load_date(F.col("put_date")), d, windows).alias("_w")
    ).distinct().withColumn("_bought", F.lit(True))
    j = reg.join(ordered, (F.col("user_id") == F.col("_u")) & (F.col("window_days") == F.col("_w")), "left")
    out = j.groupBy(F.col("window_days").cast("int").alias("window_days"), "product_id").agg(
        F.count_distinct("user_id").alias("registrants"),
        F.count_distinct(F.when(F.col("_bought"), F.col("user_id"))).alias("buyers"),
    )
    pct = F.try_divide(F.col("buyers").cast("decimal(20,6)") * 100, F.col("registrants").cast("decimal(20,6)"))
    return out.withColumn("pct", F.round(pct, 2).cast("decimal(10,2)"))


def signup_conversion(
    users: DataFrame, user_area: DataFrame, daily: DataFrame, new_visitors: DataFrame, day: str
) -> DataFrame:
    """Registrations from new visitors and returning guests, per product and area.

    Per (product, channel, province) with registrations on the day: ``r``
    registrations; ``n`` of them whose (account, device) pair is new on the day
    in that province; ``d`` distinct new devices; ``g`` guest-only devices
    active on the day that are not new guests. Reported with r-n, n/d and
    (r-n)/g to 4 places, summed over every subset of {channel, province}.
    Every part is joined to the registration base; missing counts are 0.
    """
    keys = ["product_id", "company", "province"]
    reg = registration_day(users).where(F.col("reg_day") == F.lit(day).cast("date"))
    ua = user_area.select(F.col("active_user").alias("user_id"), "product_id", "company", "province", "device_id")
    reg_area = reg.select("user_id", "product_id", "company").join(ua, ["user_id", "product_id", "company"], "left")
    nv = new_visitors.select(F.col("active_user").alias("user_id"), "product_id", "company", "province", "device_id").withColumn("_new", F.lit(True))
    r_rows = reg_area.join(nv, ["user_id", "product_id", "company", "province", "device_id"], "left")
    acct = F.col("active_user")
    guests = daily.where(F.col("event_date") == F.lit(day).cast("date")).groupBy(*keys, "device_id").agg(
        F.max(F.coalesce(acct, F.lit("")) != "").alias("_signed")
    ).where(~F.col("_signed"))
    new_guest = new_visitors.where(F.coalesce(acct, F.lit("")) == "").select(*keys, "device_id")
    g_rows = guests.join(new_guest, [*keys, "device_id"], "left_anti").select(*keys, "device_id").withColumn("_part", F.lit("g"))
    d_rows = new_visitors.select(*keys, "device_id").withColumn("_part", F.lit("d"))
    r_part = r_rows.select(*keys, "user_id", F.coalesce("_new", F.lit(False)).alias("_new"))
    base_keys = r_part.select(*keys).distinct()
    others = d_rows.unionByName(g_rows).join(base_keys, keys, "left_semi")
    rows = r_part.withColumn("_part", F.lit("r")).withColumn("device_id", F.lit(None).cast("string")).unionByName(
        others.withColumn("user_id", F.lit(None).cast("string")).withColumn("_new", F.lit(False))
    )
    part = F.col("_part")
    sets = [["product_id", *s] for s in subsets(["company", "province"])]
    out = grouping_sets(
        rows, keys, sets,
        [
            F.count_distinct(F.when(part == "r", F.col("user_id"))).alias("r"),
            F.count_distinct(F.when((part == "r") & F.col("_new"), F.col("user_id"))).alias("n"),
            F.count_distinct(F.when(part == "d", F.col("device_id"))).alias("d"),
            F.count_distinct(F.when(part == "g", F.col("device_id"))).alias("g"),
        ],
    )
    return (
        out.withColumn("r_minus_n", F.col("r") - F.col("n"))
        .withColumn("new_rate", F.round(F.try_divide(F.col("n").cast("double"), F.col("d")), 4))
        .withColumn("guest_rate", F.round(F.try_divide(F.col("r_minus_n").cast("double"), F.col("g")), 4))
    )
