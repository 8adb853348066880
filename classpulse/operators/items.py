"""Item (textbook) usage: reading time, opens and events per session, day and lifetime.

Reading time pairs each open with the next event of its (session, item,
family) group when that event is a close; opens sort before closes at equal
times. Events first collapse to distinct (time, kind) points (a map-side
combinable aggregation); points are ordered inside one-minute buckets with a
window, and the last point of each bucket is paired with the first point of
the next non-empty bucket from small per-bucket summaries. No task ever sorts
more than one minute of one session's distinct points, however large a share
of the events that session holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.config import READING_FAMILIES
from classpulse.functions.frames import grouping_sets, grouping_sets_of_members, subsets
from classpulse.operators.events import raw_item

# Width of the time buckets inside which events are ordered.
BUCKET_MS = 60_000


def family_of(action: Column, families: Sequence[tuple[str, str]] = READING_FAMILIES) -> Column:
    """Family name (its open action) of an open or close action; NULL otherwise."""
    expr = None
    for open_a, close_a in families:
        cond = action.isin(open_a, close_a)
        expr = F.when(cond, F.lit(open_a)) if expr is None else expr.when(cond, F.lit(open_a))
    return expr


def is_open(action: Column, families: Sequence[tuple[str, str]] = READING_FAMILIES) -> Column:
    return action.isin([o for o, _ in families])


def pair_dwell(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str = "start_time",
    open_col: str = "_open",
    extra: Sequence[tuple[str, str, str]] = (),
) -> DataFrame:
    """Per key: ``dwell_ms`` (sum of open→close durations), ``pairs``, ``opens``,
    ``events``. ``open_col`` is a boolean column (true = open, false = close).
    ``extra`` adds (column, ``min``|``max``, output name) aggregates.

    Events first collapse to distinct (time, kind) points with their counts:
    pairing depends only on these, since of several opens at one instant only
    the last can pair and closes sort after opens at the same instant. Points
    are paired inside one-minute buckets (at most 120,000 points each), and the
    last point of a bucket with the first of the next non-empty bucket.
    """
    keys = list(keys)
    fns = {"min": F.min, "max": F.max}
    kind = F.when(F.col(open_col), 0).otherwise(1)
    rows = events.where(F.col(time_col).isNotNull()).withColumn("_kind", kind).withColumn(
        "_bucket", F.floor(F.col(time_col) / F.lit(BUCKET_MS))
    )
    points = rows.groupBy(*keys, "_bucket", F.col(time_col).alias("_t"), "_kind").agg(
        F.count(F.lit(1)).alias("_n"), *[fns[fn](c).alias(f"_x_{name}") for c, fn, name in extra]
    )
    wb = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind")
    inner = points.withColumn("_next_t", F.lead("_t").over(wb)).withColumn("_next_k", F.lead("_kind").over(wb))
    paired = (F.col("_kind") == 0) & (F.col("_next_k") == 1)
    per_bucket = inner.groupBy(*keys, "_bucket").agg(
        F.sum(F.when(paired, F.col("_next_t") - F.col("_t")).otherwise(0)).alias("_dw"),
        F.sum(F.when(paired, 1).otherwise(0)).alias("_pairs"),
        F.sum(F.when(F.col("_kind") == 0, F.col("_n")).otherwise(0)).alias("_opens"),
        F.sum("_n").alias("_events"),
        F.min(F.struct(F.col("_t").alias("t"), F.col("_kind").alias("k"))).alias("_head"),
        F.max(F.struct(F.col("_t").alias("t"), F.col("_kind").alias("k"))).alias("_tail"),
        *[fns[fn](f"_x_{name}").alias(f"_y_{name}") for c, fn, name in extra],
    )
    w = Window.partitionBy(*keys).orderBy("_bucket")
    cross = per_bucket.withColumn("_prev", F.lag("_tail").over(w)).withColumn(
        "_xpair", (F.col("_prev.k") == 0) & (F.col("_head.k") == 1)
    )
    return cross.groupBy(*keys).agg(
        (F.sum("_dw") + F.sum(F.when(F.col("_xpair"), F.col("_head.t") - F.col("_prev.t")).otherwise(0))).cast("long").alias("dwell_ms"),
        (F.sum("_pairs") + F.sum(F.when(F.col("_xpair"), 1).otherwise(0))).cast("long").alias("pairs"),
        F.sum("_opens").cast("long").alias("opens"),
        F.sum("_events").cast("long").alias("events"),
        *[fns[fn](f"_y_{name}").alias(name) for c, fn, name in extra],
    )


def _mean(num: str, den: str) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den)), F.lit(0.0))


def dwell_time(reading_events: DataFrame, families: Sequence[tuple[str, str]] = READING_FAMILIES) -> DataFrame:
    """Reading time per (session, device, item, family) from resolved reading events."""
    ev = reading_events.withColumn("family", family_of(F.col("action_title"), families)).where(
        F.col("family").isNotNull()
    ).withColumn("_open", is_open(F.col("action_title"), families))
    keys = ["group_id", "device_id", "item_id", "family"]
    out = pair_dwell(ev, keys)
    return out.select(*keys, "dwell_ms", "pairs", "opens", _mean("dwell_ms", "pairs").alias("mean_ms"))


SESSION_KEYS = ["product_id", "company", "province", "city", "device_id", "group_id", "item_id", "family", "event_date"]


def item_sessions(
    resolved: DataFrame, home_country: str, other_stage: str = "92",
    families: Sequence[tuple[str, str]] = READING_FAMILIES,
) -> DataFrame:
    """Per (product, channel, area, device, session, item, family, day) of
    home-country reading events of items with a known stage other than
    ``other_stage``: reading time and mean per pair, opens, events, max account,
    first and last time."""
    gid = F.col("group_id")
    ev = resolved.withColumn("family", family_of(F.col("action_title"), families)).where(
        F.col("family").isNotNull() & gid.isNotNull() & (gid != "") & (F.col("country") == home_country)
        & F.col("stage").isNotNull() & (F.col("stage") != other_stage)
    ).withColumn("_open", is_open(F.col("action_title"), families))
    extra = [("active_user", "max", "active_user"), ("start_time", "min", "first_time"), ("start_time", "max", "last_time")]
    dwell = pair_dwell(ev, SESSION_KEYS, extra=extra)
    return dwell.select(
        *SESSION_KEYS, "dwell_ms", _mean("dwell_ms", "pairs").alias("mean_ms"),
        "opens", "events", "active_user", "first_time", "last_time",
    )


DAILY_KEYS = ["product_id", "company", "province", "city", "item_id", "family", "event_date"]


def _signed_in(df: DataFrame) -> DataFrame:
    a = F.col("active_user")
    return df.where(a.isNotNull() & (a != ""))


def item_daily(sessions: DataFrame) -> DataFrame:
    """Signed-in reading per (product, channel, area, item, family, day):
    dwell, opens, events, mean per open, distinct users, first and last time."""
    out = _signed_in(sessions).groupBy(*DAILY_KEYS).agg(
        F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
        F.sum("events").cast("long").alias("events"), F.count_distinct("active_user").alias("users"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )
    return out.withColumn("mean_ms", _mean("dwell_ms", "opens"))


USER_DAILY_KEYS = ["product_id", "company", "province", "city", "active_user", "item_id", "family", "event_date"]


def item_user_daily(sessions: DataFrame) -> DataFrame:
    """As :func:`item_daily` with the account in the key and the max device."""
    return _signed_in(sessions).groupBy(*USER_DAILY_KEYS).agg(
        F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
        F.sum("events").cast("long").alias("events"), F.max("device_id").alias("device_id"),
    )


LIFETIME_KEYS = ["product_id", "company", "province", "city", "active_user", "item_id", "family"]


def item_user_lifetime(user_daily: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Lifetime reading per (product, channel, area, account, item, family).

    ``previous`` is the snapshot of the day before (``None``: bootstrap).
    Sums add up, ``first_day`` is the earliest day and the mean is recomputed,
    so merging yesterday's snapshot with today equals a full recompute.
    """
    rows = user_daily.select(*LIFETIME_KEYS, "dwell_ms", "opens", "events", F.col("event_date").alias("first_day"))
    if previous is not None:
        rows = previous.select(*LIFETIME_KEYS, "dwell_ms", "opens", "events", "first_day").unionByName(rows)
    out = rows.groupBy(*LIFETIME_KEYS).agg(
        F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
        F.sum("events").cast("long").alias("events"), F.min("first_day").alias("first_day"),
    )
    return out.withColumn("mean_ms", _mean("dwell_ms", "opens")).select(
        *LIFETIME_KEYS, "dwell_ms", "opens", "events", "mean_ms", "first_day"
    )


def new_item_users(lifetime: DataFrame, day: str) -> DataFrame:
    """Lifetime rows first seen on ``day``; a user reading in a new city is new there."""
    return lifetime.where(F.col("first_day") == F.lit(day).cast("date"))


def item_downloads(resolved_downloads: DataFrame) -> DataFrame:
    """Downloads and distinct signed-in users per (product, channel, area, raw item, day)."""
    a = F.col("active_user")
    return resolved_downloads.groupBy(
        "product_id", "company", "province", "city", F.col("raw_item").alias("item"), "event_date"
    ).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_distinct(F.when(a.isNotNull() & (a != ""), a)).alias("users"),
    )


DOWNLOAD_KEYS = ["product_id", "company", "country", "province", "city", "district", "active_user", "item"]


def item_user_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads per (product, channel, area, account, item as named by the event); guests stay in."""
    rows = downloads.withColumn("item", raw_item(F.col("passive_obj")))
    return rows.groupBy(*DOWNLOAD_KEYS).agg(F.count("*").alias("downloads"))


def item_user_downloads_lifetime(today: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Lifetime downloads: the snapshot of the day before (``None``: there is none) with ``today`` added."""
    rows = today if previous is None else previous.select(*today.columns).unionByName(today)
    return rows.groupBy(*DOWNLOAD_KEYS).agg(F.sum("downloads").cast("long").alias("downloads"))


def item_usage_by_area(lifetime: DataFrame) -> DataFrame:
    """Lifetime reading by product over every subset of {channel, province}."""
    cols = ["product_id", "company", "province"]
    sets = [["product_id", *s] for s in subsets(["company", "province"])]
    return grouping_sets(
        lifetime, cols, sets,
        [F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
         F.sum("events").cast("long").alias("events"), F.count_distinct("active_user").alias("users")],
    )


CUBE_COLUMNS = ["product_id", "company", "province", "stage", "subject", "grade", "item_id"]


def item_usage_cube(lifetime_with_items: DataFrame) -> DataFrame:
    """Lifetime reading over fifteen grouping sets, all with product: one of
    {stage, subject, grade} × every subset of {channel, province}; (subject,
    grade); (item, subject); (channel). Dwell, opens, events, rounded mean per
    open, distinct users; ``gid`` over ``CUBE_COLUMNS``."""
    sets = []
    for attr in ("stage", "subject", "grade"):
        for sub in subsets(["company", "province"]):
            sets.append(["product_id", attr, *sub])
    sets += [["product_id", "subject", "grade"], ["product_id", "item_id", "subject"], ["product_id", "company"]]
    measures = ["dwell_ms", "opens", "events"]
    out = grouping_sets_of_members(lifetime_with_items, CUBE_COLUMNS, sets, "active_user", "users", measures)
    mean = F.round(_mean("dwell_ms", "opens")).cast("long")
    return out.select(*CUBE_COLUMNS, *measures, "users", "gid", mean.alias("mean_ms"))


def item_usage_trend(daily: DataFrame) -> DataFrame:
    """Per (product, channel, day): dwell, opens, events, rounded mean per open and
    ``user_item_count`` (sum of per-item distinct users)."""
    out = daily.groupBy("product_id", "company", "event_date").agg(
        F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
        F.sum("events").cast("long").alias("events"), F.sum("users").cast("long").alias("user_item_count"),
    )
    return out.withColumn("mean_ms", F.round(_mean("dwell_ms", "opens")).cast("long")).select(
        "product_id", "company", "event_date", "dwell_ms", "opens", "events", "mean_ms", "user_item_count"
    )


def action_trend(clean: DataFrame, action_sets: dict[str, Sequence[str]]) -> DataFrame:
    """Events and distinct devices per (action set, product, day)."""
    sets = F.array(*[F.when(F.col("action_title").isin(list(v)), F.lit(k)) for k, v in action_sets.items()])
    rows = clean.select("product_id", "event_date", "device_id", F.explode(F.array_compact(sets)).alias("action_set"))
    return rows.groupBy("action_set", "product_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")
    )


BUYER_SETS = [["subject", "grade"], ["subject"], ["grade"]]


def buyer_dwell(lifetime_with_items: DataFrame, buyers: DataFrame) -> DataFrame:
    """Lifetime reading of paying users (matched on account alone) by (product,
    province) × {(subject, grade), subject, grade}: dwell, opens, rounded mean."""
    rows = lifetime_with_items.join(buyers.select(F.col("user_id").alias("active_user")).distinct(), "active_user", "left_semi")
    cols = ["product_id", "province", "subject", "grade"]
    sets = [["product_id", "province", *s] for s in BUYER_SETS]
    out = grouping_sets(
        rows, cols, sets,
        [F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.sum("opens").cast("long").alias("opens"),
         F.count_distinct("active_user").alias("users")],
    )
    return out.withColumn("mean_ms", F.round(_mean("dwell_ms", "opens")).cast("long"))


def buyer_active_days(sessions_with_items: DataFrame, buyers: DataFrame) -> DataFrame:
    """Reading days of paying users: distinct (user, day) pairs, users and rounded
    days per user, by (product, province) × {(subject, grade), subject, grade}."""
    rows = sessions_with_items.join(
        buyers.select(F.col("user_id").alias("active_user")).distinct(), "active_user", "left_semi"
    ).select("product_id", "province", "subject", "grade", "active_user", "event_date").distinct()
    cols = ["product_id", "province", "subject", "grade"]
    sets = [["product_id", "province", *s] for s in BUYER_SETS]
    out = grouping_sets(
        rows.withColumn("_ud", F.concat_ws("|", "active_user", F.col("event_date").cast("string"))), cols, sets,
        [F.count_distinct("_ud").alias("user_days"), F.count_distinct("active_user").alias("users")],
    )
    return out.withColumn("days_per_user", F.round(F.try_divide(F.col("user_days").cast("double"), F.col("users")), 0))


def imputed_dwell(hourly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimated reading time from hourly (session, item) rows: Σ(mean × opens) and
    the open-weighted mean per ``by``; 0 when there are no opens. Also the summed
    paired dwell and the row count."""
    out = hourly.groupBy(*by).agg(
        F.sum(F.col("mean_ms") * F.col("opens")).alias("estimated_ms"),
        F.sum("opens").cast("long").alias("opens"),
        F.sum("dwell_ms").cast("long").alias("dwell_ms"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.withColumn("mean_ms", _mean("estimated_ms", "opens"))
