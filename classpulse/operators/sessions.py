"""Sessions and visitors: client sessions, daily visitors, lifetime visitors.

Launch counting follows the 15-minute rule: within a client session, a gap of
more than ``gap_ms`` between consecutive distinct event times starts a new
launch; the other gaps add up to the active time.

The rule is computed without collecting or sorting a whole session in one
task: times are first reduced to their first and last value per gap-wide time
bucket (a map-side combinable aggregation), which is exact because no gap
inside a bucket can exceed the bucket width. Only the bucket summaries, at
most 97 per session and day, are ordered with a window. A session holding a
large share of all events therefore costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.functions.frames import latest
from classpulse.functions.timeutil import utc_date

SESSION_GEO = ["remote_addr", "country", "province", "city", "district"]
# Clean event columns that sessions are built from.
EVENT_COLUMNS = [
    "event_date", "start_time", "group_id", "action_title", "product_id", "company", "device_id", "active_user", *SESSION_GEO,
]


def _rounded_seconds(ms: Column) -> Column:
    """Milliseconds to whole seconds, half up (inputs are non-negative)."""
    return F.floor((ms + F.lit(500)) / F.lit(1000)).cast("long")


def _bucketed(
    events: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    time_col: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Level 1: per (keys, time bucket) the first/last time, row count and ``extra``."""
    bucket = F.floor(F.col(time_col) / F.lit(gap_ms)).alias("_bucket")
    return events.groupBy(*keys, bucket).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        *extra,
    )


def _launch_terms(buckets: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Adds the gap to the previous non-empty bucket of the same key."""
    w = Window.partitionBy(*keys).orderBy("_bucket")
    return buckets.withColumn("_gap", F.col("_first") - F.lag("_last").over(w))


def _launch_aggs(gap_ms: int) -> list[Column]:
    gap = F.col("_gap")
    new_launches = F.sum(F.when(gap > gap_ms, 1).otherwise(0))
    active_ms = F.sum(F.col("_last") - F.col("_first")) + F.sum(
        F.when(gap <= gap_ms, gap).otherwise(0)
    )
    return [
        (new_launches + 1).cast("long").alias("launch_count"),
        _rounded_seconds(active_ms).alias("launch_used_time"),
    ]


def launch_metrics(
    events: DataFrame,
    keys: Sequence[str] = ("product_id", "company", "device_id", "group_id"),
    gap_ms: int = 900_000,
    time_col: str = "start_time",
    count: str | None = None,
) -> DataFrame:
    """Launches and active seconds per key under the gap rule.

    ``launch_count`` = 1 + gaps over ``gap_ms`` (exactly ``gap_ms`` continues);
    ``launch_used_time`` = the other gaps summed, in seconds rounded half up.
    A single event is 1 launch and 0 s. Rows with a NULL time are ignored.
    ``count`` names a further column with the number of events.
    """
    keys = list(keys)
    rows = events.where(F.col(time_col).isNotNull())
    b = _launch_terms(_bucketed(rows, keys, gap_ms, time_col), keys, gap_ms)
    counted = [F.sum("_rows").cast("long").alias(count)] if count else []
    return b.groupBy(*keys).agg(*_launch_aggs(gap_ms), *counted)


def _session_rollup(
    events: DataFrame, keys: list[str], max_cols: list[str], s: RunSettings
) -> DataFrame:
    rows = events.where(F.col("start_time").isNotNull())
    extra = [latest("start_time", c).alias(f"_l_{c}") for c in SESSION_GEO]
    extra += [F.max(c).alias(f"_m_{c}") for c in max_cols]
    # The window and the rollup share one exchange by session, of at most 97 bucket summaries
    # per session and day. The session is part of its key, so a device or account with
    # very many sessions spreads over tasks.
    b = _launch_terms(_bucketed(rows, keys, s.launch_gap_ms, "start_time", extra), keys, s.launch_gap_ms)
    # Buckets are ordered by time, so the latest bucket holding a value has the latest value.
    return b.groupBy(*keys).agg(
        *[latest("_bucket", f"_l_{c}").alias(c) for c in SESSION_GEO],
        *[F.max(f"_m_{c}").alias(c) for c in max_cols],
        F.min("_first").alias("first_access_time"),
        F.max("_last").alias("last_access_time"),
        F.sum("_rows").cast("long").alias("action_count"),
        *_launch_aggs(s.launch_gap_ms),
    )


def session_input(clean: DataFrame, s: RunSettings = DEFAULTS, identity: str = "device_id") -> DataFrame:
    """Home-country events with a product and the identity, system actions excluded."""
    ident = F.col(identity)
    return clean.where(
        (F.col("country") == s.home_country)
        & F.col("product_id").isNotNull() & (F.col("product_id") != "")
        & ident.isNotNull() & (ident != "")
        & ~F.col("action_title").startswith(s.system_action_prefix)
    )


def device_sessions(clean: DataFrame, s: RunSettings = DEFAULTS) -> DataFrame:
    """One row per (product, channel, device, session, day) of home-country events.

    Address and geography: the latest non-NULL value in the session (ties:
    greatest). ``active_user`` = max; first/last event time; event count;
    launches and active seconds by the gap rule.
    """
    keys = ["product_id", "company", "device_id", "group_id", "event_date"]
    out = _session_rollup(session_input(clean, s, "device_id"), keys, ["active_user"], s)
    return out.select(
        *keys, *SESSION_GEO, "active_user", "first_access_time", "last_access_time",
        "action_count", "launch_count", "launch_used_time",
    )


def account_sessions(clean: DataFrame, s: RunSettings = DEFAULTS) -> DataFrame:
    """As :func:`device_sessions`, keyed by account; ``device_id`` = max device."""
    keys = ["product_id", "company", "active_user", "group_id", "event_date"]
    out = _session_rollup(session_input(clean, s, "active_user"), keys, ["device_id"], s)
    return out.select(
        *keys, "device_id", *SESSION_GEO, "first_access_time", "last_access_time",
        "action_count", "launch_count", "launch_used_time",
    )


def visitor_daily(sessions: DataFrame) -> DataFrame:
    """One row per (product, channel, account, device, day); a NULL account is its own group.

    Address and geography from the session with the latest last access (ties:
    greatest value, NULLs skipped); min first, max last; sums of events, active
    seconds and launches; ``session_count`` = sessions.
    """
    keys = ["product_id", "company", "active_user", "device_id", "event_date"]
    return sessions.groupBy(*keys).agg(
        *[latest("last_access_time", c).alias(c) for c in SESSION_GEO],
        F.min("first_access_time").alias("first_access_time"),
        F.max("last_access_time").alias("last_access_time"),
        F.sum("action_count").cast("long").alias("action_count"),
        F.sum("launch_used_time").cast("long").alias("launch_used_time"),
        F.sum("launch_count").cast("long").alias("launch_count"),
        F.count(F.lit(1)).alias("session_count"),
    )


def account_daily(sessions: DataFrame) -> DataFrame:
    """Account sessions rolled up per (product, channel, account, day)."""
    keys = ["product_id", "company", "active_user", "event_date"]
    return sessions.groupBy(*keys).agg(
        F.max("device_id").alias("device_id"),
        F.sum("action_count").cast("long").alias("action_count"),
        F.sum("launch_count").cast("long").alias("launch_count"),
        F.count(F.lit(1)).alias("session_count"),
    )


LIFETIME_KEYS = ["product_id", "company", "active_user", "device_id"]
LIFETIME_COLUMNS = LIFETIME_KEYS + SESSION_GEO + [
    "first_access_time", "last_access_time", "action_count", "launch_used_time",
    "launch_count", "session_count", "active_days",
]


def _as_lifetime(daily: DataFrame) -> DataFrame:
    return daily.withColumn("active_days", F.lit(1).cast("long")).select(*LIFETIME_COLUMNS)


def visitor_lifetime(daily: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Lifetime totals per (product, channel, account, device).

    ``previous`` is the snapshot of the day before ``daily``'s days (``None``
    means bootstrap from ``daily`` alone). Merging the previous snapshot with
    one new day equals recomputing from every day: geography comes from the row
    with the latest last access, times take min/max, counts add up and
    ``active_days`` counts days.
    """
    rows = _as_lifetime(daily)
    if previous is not None:
        rows = previous.select(*LIFETIME_COLUMNS).unionByName(rows)
    geo = F.max(F.struct(F.col("last_access_time"), *[F.col(c) for c in SESSION_GEO])).alias("_geo")
    out = rows.groupBy(*LIFETIME_KEYS).agg(
        geo,
        F.min("first_access_time").alias("first_access_time"),
        F.max("last_access_time").alias("last_access_time"),
        *[F.sum(c).cast("long").alias(c) for c in ("action_count", "launch_used_time", "launch_count", "session_count", "active_days")],
    )
    return out.select(*LIFETIME_KEYS, *[F.col("_geo")[c].alias(c) for c in SESSION_GEO], *LIFETIME_COLUMNS[len(LIFETIME_KEYS) + len(SESSION_GEO):])


def visitor_places(clean: DataFrame, s: RunSettings = DEFAULTS) -> DataFrame:
    """Keys and geography of :func:`visitor_lifetime` over the days of ``clean``, without its measures.

    Leaving out launches saves ordering the events of each session.
    """
    keys = ["product_id", "company", "device_id", "group_id", "event_date"]
    rows = session_input(clean, s, "device_id").where(F.col("start_time").isNotNull())
    sessions = rows.groupBy(*keys).agg(
        *[latest("start_time", c).alias(c) for c in SESSION_GEO], F.max("active_user").alias("active_user"),
        F.max("start_time").alias("last_access_time"),
    )
    daily = sessions.groupBy(*LIFETIME_KEYS, "event_date").agg(
        *[latest("last_access_time", c).alias(c) for c in SESSION_GEO], F.max("last_access_time").alias("last_access_time")
    )
    last = F.max(F.struct("last_access_time", *SESSION_GEO)).alias("_last")
    return daily.groupBy(*LIFETIME_KEYS).agg(last).select(*LIFETIME_KEYS, *[F.col("_last")[c].alias(c) for c in SESSION_GEO])


def new_visitors(lifetime: DataFrame, day: str) -> DataFrame:
    """Lifetime rows first seen on ``day`` (UTC). The unit is the (account, device)
    pair, so a device seen before as a guest is new when first used with an account."""
    return lifetime.where(utc_date(F.col("first_access_time")) == F.lit(day).cast("date"))


def peak_sessions(sessions: DataFrame, minutes: int = 10) -> DataFrame:
    """The greatest number of sessions open at once per product and day, and when it was first reached.

    A session is open from its first through its last event. Openings and closings
    are summed per millisecond, then counted on within stretches of ``minutes``, each
    starting from what the ones before it left open; no task gets more than one such stretch of a product's day.
    """
    keys = ["product_id", "event_date"]
    turns = sessions.select(*keys, F.explode(F.array(
        F.struct(F.col("first_access_time").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct((F.col("last_access_time") + 1).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("_t")).select(*keys, "_t.*")
    turns = turns.groupBy(*keys, "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    turns = turns.withColumn("_stretch", F.floor(F.col("at") / (minutes * 60_000)))
    change = F.sum(F.col("opened") - F.col("closed"))
    stretches = turns.groupBy(*keys, "_stretch").agg(change.alias("_change"), F.sum("opened").alias("_opened"))
    earlier = Window.partitionBy(*keys).orderBy("_stretch")
    stretches = stretches.withColumn("_before", F.sum("_change").over(earlier) - F.col("_change"))
    inside = Window.partitionBy(*keys, "_stretch").orderBy("at")
    open_now = turns.withColumn("_open", change.over(inside)).where("opened > 0")
    highest = open_now.groupBy(*keys, "_stretch").agg(F.min(F.struct((-F.col("_open")).alias("less"), "at")).alias("_top"))
    same = [highest[c].eqNullSafe(stretches[c]) for c in (*keys, "_stretch")]
    tops = stretches.join(highest, same, "left").select(
        *[stretches[c] for c in keys], "_opened",
        F.when(F.col("_top").isNotNull(), F.struct((F.col("_top.less") - F.col("_before")).alias("less"), F.col("_top.at").alias("at"))).alias("_top"),
    )
    return tops.groupBy(*keys).agg(F.sum("_opened").alias("sessions"), F.min("_top").alias("_top")).select(
        *keys, "sessions", (-F.col("_top.less")).alias("peak"), F.col("_top.at").alias("peak_time")
    )
