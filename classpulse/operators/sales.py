"""Orders and sales: the order line fact, its enrichment and the sales reports.

Sales measures are distinct buyers and summed quantity. Distinct counts do
not add up across rows, so every subtotal is computed from line-level rows
with grouping sets, and ``gid`` tells a subtotal from a real NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.frames import current_state, grouping_sets, grouping_sets_of_members, top_row_per_key, version_of
from classpulse.functions.timeutil import DAY_MS, HOUR_MS, text_day, text_ms


def _measures():
    return [F.count_distinct("user_id").alias("buyers"), F.sum("quantity").cast("long").alias("quantity")]


def order_lines(headers: DataFrame, lines: DataFrame, day_key: str, grant_type: str = "01") -> DataFrame:
    """Order line fact as of load day ``day_key``.

    Newest line version per (app, order number, line id) and newest header per
    (app, order number); statuses are kept. Lines join headers on both app and
    order number, since order numbers are unique only within an app. Times
    become days (invalid values such as ``0000-00-00`` give NULL); quantity
    becomes an integer (invalid gives NULL).
    """
    order = [version_of(), F.col("put_date")]
    h = top_row_per_key(headers.where(F.col("put_date") <= day_key), ["app_id", "app_order_id"], order)
    ln = top_row_per_key(lines.where(F.col("put_date") <= day_key), ["app_id", "app_order_id", "id"], order)
    h = h.select(
        "app_id", "app_order_id", "user_id", F.col("sale_channel_id").alias("channel"), "s_state",
        text_day(F.col("s_create_time")).alias("create_day"), text_day(F.col("pay_time")).alias("pay_day"),
    )
    ln = ln.select(
        "app_id", "app_order_id", F.col("id").alias("line_id"), F.col("product_id").alias("item_id"),
        F.when(F.col("quantity").rlike(r"^\s*-?\d+\s*$"), F.trim(F.col("quantity")).try_cast("int")).alias("quantity"),
    )
    return ln.join(h, ["app_id", "app_order_id"]).select(
        "app_id", "app_order_id", "line_id", "user_id", "item_id", "channel", "s_state", "quantity",
        "create_day", "pay_day", F.lit(grant_type).alias("grant_type"),
    )


def current_orders(headers: DataFrame, day_key: str, states: Sequence[str]) -> DataFrame:
    """Current live order headers as of load day ``day_key`` that are in one of ``states``."""
    return current_state(headers, ["app_id", "app_order_id"], as_of=day_key).where(F.col("s_state").isin(list(states)))


def revenue_by_month(orders: DataFrame, refunded_state: str = "130") -> DataFrame:
    """Money paid, refunded and left per application, channel and month of payment.

    ``orders`` has one row per order. Prices are text with two decimal places;
    anything else counts 0. An invalid payment time gives the month NULL.
    """
    text = F.col("pay_price")
    price = F.when(text.rlike(r"^-?\d+\.\d{2}$"), text.try_cast("decimal(18,2)"))
    money = F.coalesce(price, F.lit(0).cast("decimal(18,2)"))
    refund = F.when(F.col("s_state") == refunded_state, money).otherwise(F.lit(0).cast("decimal(18,2)"))
    rows = orders.select(
        "app_id", F.col("sale_channel_id").alias("channel"),
        F.date_format(text_day(F.col("pay_time")), "yyyy-MM").alias("pay_month"), money.alias("_paid"), refund.alias("_back"),
    )
    return rows.groupBy("app_id", "channel", "pay_month").agg(
        F.count("*").alias("orders"),
        F.sum("_paid").cast("decimal(18,2)").alias("paid"),
        F.sum("_back").cast("decimal(18,2)").alias("refunded"),
        (F.sum("_paid") - F.sum("_back")).cast("decimal(18,2)").alias("net"),
    )


def buyer_at_payment(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each order with the organisation and area that its buyer had when paying.

    ``orders`` has one row per order; those without a buyer or a valid time of
    payment drop. ``accounts`` holds periods (user_id, product_id, company, org_id,
    province, city, valid_from, valid_to). Of several that hold the moment, the order's own
    application comes first, then the latest begun, then the smallest product and channel.

    Orders and periods meet by account and month, so an account with very many orders spreads over tasks.
    """
    keys = ["app_id", "app_order_id", "user_id", "pay_time"]
    paid = orders.withColumn("pay_time", text_ms(F.col("pay_time"))).select(*keys)
    paid = paid.where("user_id <> '' and pay_time is not null")

    def month(ms: Column) -> Column:
        at = F.timestamp_millis(ms)
        return F.year(at) * 12 + F.month(at)

    first, last = paid.agg(F.min("pay_time"), F.max("pay_time")).first()
    if first is None:
        first = last = 0
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    periods = accounts.where((F.col("valid_from") <= last) & (F.coalesce("valid_to", F.lit(last + 1)) > first)).select(
        F.col("user_id").alias("_user"), "product_id", "company", "org_id", "province", "city", "valid_from", "valid_to",
        F.explode(F.sequence(month(F.greatest("valid_from", F.lit(first))), month(until))).alias("_month"),
    )
    holds = (F.col("valid_from") <= F.col("pay_time")) & (F.col("valid_to").isNull() | (F.col("pay_time") < F.col("valid_to")))
    joined = paid.join(periods, (F.col("user_id") == F.col("_user")) & (month(F.col("pay_time")) == F.col("_month")) & holds, "left")
    order = F.struct(
        (~F.col("product_id").eqNullSafe(F.col("app_id"))).alias("other"), (-F.col("valid_from")).alias("age"),
        "product_id", "company", "org_id", "province", "city",
    )
    best = joined.groupBy(*keys).agg(F.min(F.when(F.col("_user").isNotNull(), order)).alias("_best"))
    return best.select("app_id", "app_order_id", "user_id", "pay_time", "_best.org_id", "_best.province", "_best.city")


def purchase_journey(orders: DataFrame, lines: DataFrame, events: DataFrame, opened: DataFrame, days: int = 7) -> DataFrame:
    """What each order's buyer did in the ``days`` before paying.

    ``orders`` has one row per order with a buyer; ``events`` are clean events,
    ``opened`` (active_user, item_id, start_time) the openings of items. Hours
    that lie in an order's window as a whole are joined as one row per session;
    single events are joined only for the hours in which the window starts and
    ends, so a buyer with very many events and orders stays affordable.
    """
    keys = ["app_id", "app_order_id"]
    windows = orders.select(*keys, F.col("user_id").alias("active_user"), text_ms(F.col("pay_time")).alias("_to"))
    windows = windows.where("_to IS NOT NULL AND active_user <> ''").withColumn("_from", F.col("_to") - days * DAY_MS)
    seen = events.select("active_user", "group_id", "start_time", F.floor(F.col("start_time") / HOUR_MS).alias("_hour"))
    hours = seen.groupBy("active_user", "group_id", "_hour").agg(F.count("*").alias("n"), F.max("start_time").alias("last"))
    hours = hours.withColumn("_day", F.floor(F.col("_hour") / 24))
    whole = (F.col("_hour") * HOUR_MS >= F.col("_from")) & ((F.col("_hour") + 1) * HOUR_MS <= F.col("_to"))
    day_of = F.explode(F.sequence(F.floor(F.col("_from") / DAY_MS), F.floor(F.col("_to") / DAY_MS)))
    by_hour = windows.withColumn("_day", day_of).join(hours, ["active_user", "_day"]).where(whole)
    edges = F.explode(F.array_distinct(F.array(*[F.floor(F.col(c) / HOUR_MS) for c in ("_from", "_to")])))
    inside = (F.col("start_time") >= F.col("_from")) & (F.col("start_time") < F.col("_to"))
    single = windows.withColumn("_hour", edges).join(seen, ["active_user", "_hour"]).where(inside & ~whole)
    parts = by_hour.select(*keys, "group_id", "n", "last").unionByName(
        single.select(*keys, "group_id", F.lit(1).cast("long").alias("n"), F.col("start_time").alias("last"))
    )
    activity = parts.groupBy(*keys).agg(
        F.sum("n").alias("events"), F.count_distinct("group_id").alias("sessions"), F.max("last").alias("last_time")
    )
    bought = windows.join(lines.select(*keys, "item_id").distinct(), keys)
    b, o = bought.alias("b"), opened.alias("o")
    same = (F.col("b.active_user") == F.col("o.active_user")) & (F.col("b.item_id") == F.col("o.item_id"))
    in_window = (F.col("o.start_time") >= F.col("b._from")) & (F.col("o.start_time") < F.col("b._to"))
    bought = b.join(o, same & in_window, "left_semi").select(*keys).distinct().withColumn("_opened", F.lit(True))
    out = windows.join(activity, keys, "left").join(bought, keys, "left")
    return out.select(
        *keys, F.col("active_user").alias("user_id"), F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"), "last_time", F.coalesce("_opened", F.lit(False)).alias("opened_item"),
    )


def add_entitlements(
    lines: DataFrame, grants: DataFrame, product: str, channel: str, grant_type: str | Column = "02",
    published_state: str = "110",
) -> DataFrame:
    """Appends granted entitlements as quantity-one lines of a fixed product and
    channel, paid on their creation day. Grants: newest row per id, kept with
    ``row_status`` 1 and state ``published_state``."""
    g = top_row_per_key(grants, ["id"], [version_of(), F.col("put_date")])
    g = g.where((F.col("row_status") == "1") & (F.col("s_state") == published_state))
    day = text_day(F.col("s_create_time"))
    extra = g.select(
        F.lit(product).alias("app_id"), F.col("id").alias("app_order_id"), F.col("id").alias("line_id"),
        "user_id", F.col("item_id"), F.lit(channel).alias("channel"), F.col("s_state"),
        F.lit(1).alias("quantity"), day.alias("create_day"), day.alias("pay_day"), F.lit(grant_type).alias("grant_type"),
    )
    return lines.unionByName(extra.select(*lines.columns))


def sales_fact(lines: DataFrame, area: DataFrame, items: DataFrame, legacy_grades: dict[str, str] | None = None) -> DataFrame:
    """Order lines with the buyer's dominant area (by account and app) and the
    item's subject and grade; legacy grade codes are remapped once here.
    Adds ``pay_month`` (``YYYY-MM``)."""
    legacy_grades = legacy_grades if legacy_grades is not None else {"36": "26"}
    a = area.select(
        F.col("active_user").alias("_u"), F.col("product_id").alias("_p"), F.col("country"), F.col("province"), F.col("city")
    )
    it = current_state(items, ["id"]).select(F.col("id").alias("_iid"), "subject", "grade")
    grade = F.col("grade")
    for old, new in legacy_grades.items():
        grade = F.when(grade == old, F.lit(new)).otherwise(grade)
    j = lines.join(a, (F.col("user_id") == F.col("_u")) & (F.col("app_id") == F.col("_p")), "left").join(
        it, F.col("item_id") == F.col("_iid"), "left"
    )
    return j.withColumn("grade", grade).withColumn("pay_month", F.date_format("pay_day", "yyyy-MM")).drop("_u", "_p", "_iid")


def sales_by_item(fact: DataFrame) -> DataFrame:
    """Buyers and quantity per (app, channel, item) by grant type or by pay month."""
    cols = ["app_id", "channel", "item_id", "grant_type", "pay_month"]
    sets = [["app_id", "channel", "item_id", "grant_type"], ["app_id", "channel", "item_id", "pay_month"]]
    return grouping_sets(fact, cols, sets, _measures()).drop("gid")


def buyer_counts(fact: DataFrame) -> DataFrame:
    """Distinct buyers per (app, channel), alone (``dim`` ``''``) and by subject,
    grade or pay month (``dim`` names the column, ``value`` holds its value)."""
    dims = F.array(
        F.struct(F.lit("").alias("dim"), F.lit("").alias("value")),
        F.struct(F.lit("subject").alias("dim"), F.col("subject").alias("value")),
        F.struct(F.lit("grade").alias("dim"), F.col("grade").alias("value")),
        F.struct(F.lit("pay_month").alias("dim"), F.col("pay_month").alias("value")),
    )
    rows = fact.select("app_id", "channel", "user_id", F.explode(dims).alias("_d")).select(
        "app_id", "channel", "user_id", "_d.dim", "_d.value"
    )
    return rows.groupBy("app_id", "channel", "dim", "value").agg(F.count_distinct("user_id").alias("buyers"))


def sales_by_area(fact: DataFrame) -> DataFrame:
    """Buyers and quantity per (app, channel, country, province) × optional
    (subject, grade) × optional pay month; rows without a province drop."""
    cols = ["app_id", "channel", "country", "province", "subject", "grade", "pay_month"]
    base = ["app_id", "channel", "country", "province"]
    sets = [base, base + ["subject", "grade"], base + ["pay_month"], base + ["subject", "grade", "pay_month"]]
    return grouping_sets(fact.where(F.col("province").isNotNull()), cols, sets, _measures())


def sales_daily(fact: DataFrame, day: str) -> DataFrame:
    """Buyers and quantity per (app, channel, country, province) of lines paid on ``day``."""
    return fact.where(F.col("pay_day") == F.lit(day).cast("date")).groupBy(
        "app_id", "channel", "country", "province"
    ).agg(*_measures())


# Column order of the sales cube; grouping ids are bit masks over it (first = highest bit).
CUBE_COLUMNS = ["app_id", "channel", "user_id", "item_id", "subject", "grade", "country", "province", "grant_type", "pay_month"]
# The fifteen cube sets beyond (app, channel); the account column is in none of them.
CUBE_SETS = [
    ["item_id", "subject", "grade"],
    ["item_id", "subject", "grade", "country", "province"],
    ["subject", "grade"],
    ["subject", "grade", "country", "province", "pay_month"],
    ["item_id", "grant_type"],
    ["item_id", "pay_month"],
    ["subject"],
    ["grade"],
    [],
    ["pay_month"],
    ["country", "province"],
    ["country", "province", "pay_month"],
    ["subject", "grade", "pay_month"],
    ["subject", "pay_month"],
    ["subject", "grade", "country", "province"],
]


def sales_cube(fact: DataFrame) -> DataFrame:
    """Buyers and quantity over the fifteen cube sets, each with app and channel;
    ``gid`` is the grouping id over ``CUBE_COLUMNS``."""
    sets = [["app_id", "channel", *s] for s in CUBE_SETS]
    out = grouping_sets_of_members(fact, CUBE_COLUMNS, sets, "user_id", "buyers", ["quantity"])
    return out.select(*[c for c in CUBE_COLUMNS if c != "user_id"], "buyers", "quantity", "gid")


def cumulative_buyers(lines: DataFrame, area: DataFrame, day: str) -> DataFrame:
    """Distinct buyers of orders created up to ``day`` per (app, channel, dominant
    country and province); unknown areas are ``''``."""
    a = area.select(F.col("active_user").alias("_u"), F.col("product_id").alias("_p"), "country", "province")
    j = lines.where(F.col("create_day") <= F.lit(day).cast("date")).join(
        a, (F.col("user_id") == F.col("_u")) & (F.col("app_id") == F.col("_p")), "left"
    )
    return j.groupBy(
        "app_id", "channel", F.coalesce("country", F.lit("")).alias("country"), F.coalesce("province", F.lit("")).alias("province")
    ).agg(F.count_distinct("user_id").alias("buyers"))


def tracking_coverage(lines: DataFrame, user_area: DataFrame) -> DataFrame:
    """Buyers per (app, pay month) and how many of them appear in the event data
    (a user-area row for the same account and app)."""
    seen = user_area.select(F.col("active_user").alias("_u"), F.col("product_id").alias("_p")).distinct().withColumn("_seen", F.lit(True))
    j = lines.where(F.col("pay_day").isNotNull()).join(
        seen, (F.col("user_id") == F.col("_u")) & (F.col("app_id") == F.col("_p")), "left"
    )
    return j.groupBy("app_id", F.date_format("pay_day", "yyyy-MM").alias("pay_month")).agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct(F.when(F.col("_seen"), F.col("user_id"))).alias("tracked"),
    )


def item_activation(held: DataFrame, opened: DataFrame) -> DataFrame:
    """Holders of each item, and how many of them opened it from the day on which they got it.

    ``held`` and ``opened`` hold (user_id, item_id, day), repeated or not. ``mean_days`` is
    the mean time from getting to first opening.
    """
    held = held.where("user_id <> '' and item_id <> '' and day is not null").groupBy("user_id", "item_id").agg(F.min("day").alias("day"))
    opened = opened.select("user_id", "item_id", F.col("day").alias("_opened")).distinct()
    used = held.join(opened, ["user_id", "item_id"], "left").groupBy("user_id", "item_id", "day").agg(
        F.min(F.when(F.col("_opened") >= F.col("day"), F.col("_opened"))).alias("_opened")
    )
    out = used.groupBy("item_id").agg(
        F.count("*").alias("holders"), F.count("_opened").alias("openers"), F.avg(F.datediff("_opened", "day")).alias("mean_days")
    )
    percent = F.round(F.col("openers").cast("decimal(20,0)") * 100 / F.col("holders"), 2).cast("decimal(5,2)")
    return out.select("item_id", "holders", "openers", percent.alias("opened_pct"), "mean_days")
