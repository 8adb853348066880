"""Event cleaning: from raw client log rows to the clean event fact.

The clean fact has one row per (session, action, start time): repeated and
resent log rows collapse to the one with the smallest id. Each row carries its
UTC event day, canonical channel and product, geography from the client
address, and a device id resolved from the client strings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.functions.address import first_ipv4
from classpulse.functions.client import field, kv
from classpulse.functions.frames import apply_alias, current_state, top_row_per_key
from classpulse.functions.timeutil import load_date, utc_date, utc_hour_start

# Columns of the clean event fact, in order.
CLEAN_COLUMNS = [
    "id", "event_date", "start_time", "group_id", "action_title", "product_id", "company",
    "device_id", "active_user", "passive_obj", "remote_addr", "country", "province", "city",
    "district", "log_version", "hardware", "os", "soft", "put_date",
]
DEDUPE_KEY = ["group_id", "action_title", "start_time"]
GEOGRAPHY = ["country", "province", "city", "district"]
# Columns that deduplication carries for a clean column, where that is not the column itself.
CARRIED_FOR = {
    "event_date": ["start_time"], "company": ["company", "product_id"], "product_id": ["company", "product_id"],
    **dict.fromkeys(GEOGRAPHY, ["remote_addr"]),
}


def _d(day: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _key(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def _ms(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000


def filter_events(raw: DataFrame, noise_product: str = "2102", noise_action: str = "sys_1001") -> DataFrame:
    """Drops rows without a start time and rows of the noisy (product, action) pair.

    Matching is exact. As in SQL, a row equal on one half and NULL on the
    other is dropped too, because ``NOT (true AND NULL)`` is not true.
    """
    noisy = (F.col("product_id") == noise_product) & (F.col("action_title") == noise_action)
    return raw.where(F.col("start_time").isNotNull() & ~noisy)


def assign_event_date(raw: DataFrame, keep_days: int = 1) -> DataFrame:
    """Adds ``load_date`` and UTC ``event_date``; keeps rows whose event day lies in
    the ``keep_days`` days ending on their load day (NULL start times drop)."""
    out = raw.withColumn("load_date", load_date(F.col("put_date"))).withColumn(
        "event_date", utc_date(F.col("start_time"))
    )
    lag = F.datediff(F.col("load_date"), F.col("event_date"))
    return out.where(F.col("start_time").isNotNull() & lag.between(0, keep_days - 1))


def ip_range_buckets(ip_ranges: DataFrame) -> DataFrame:
    """Address ranges keyed by /16 block, so a range lookup becomes an equi-join.

    A range appears once per /16 block it touches. Ranges do not overlap, so
    the table has at most (ranges + 65,536) rows whatever the range sizes.
    """
    return ip_ranges.withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright("start_ip", 16), F.shiftright("end_ip", 16))),
    )


def geolocate(events: DataFrame, ip_ranges: DataFrame, addr_col: str = "remote_addr") -> DataFrame:
    """Adds ``ip``, ``country``, ``province``, ``city``, ``district`` from the first
    IPv4 of the proxy chain and the inclusive, non-overlapping address ranges.

    The join is an equi-join on the /16 block plus a ``BETWEEN`` check, never a
    nested loop; no address or no matching range gives NULLs.
    """
    buckets = ip_range_buckets(ip_ranges).select(
        F.col("_bucket"), F.col("start_ip").alias("_lo"), F.col("end_ip").alias("_hi"),
        F.col("country").alias("_country"), F.col("province").alias("_province"),
        F.col("city").alias("_city"), F.col("district").alias("_district"),
    )
    with_ip = events.withColumn("ip", first_ipv4(F.col(addr_col)))
    cond = (F.shiftright(F.col("ip"), 16) == F.col("_bucket")) & F.col("ip").between(F.col("_lo"), F.col("_hi"))
    drop = [c for c in ("country", "province", "city", "district") if c in events.columns]
    joined = with_ip.drop(*drop).join(buckets, cond, "left")
    return joined.select(
        *[c for c in with_ip.columns if c not in drop],
        F.col("_country").alias("country"), F.col("_province").alias("province"),
        F.col("_city").alias("city"), F.col("_district").alias("district"),
    )


def device_expr(os: Column, hardware: Column, log_version: Column, group_id: Column) -> Column:
    """Device id by client kind and log version.

    Windows desktops: hardware ``deviceId``, else the 7th hardware field.
    Newer clients (version > 1): non-empty os ``deviceId``, else the session id.
    Old clients: digits after ``DeviceId(IMEI):`` in os, else the session id
    unless it is 13 characters long, else ``''``.
    """
    is_windows = F.instr(os, "Windows") > 0
    newer = log_version.try_cast("double") > 1
    windows_id = F.coalesce(kv(hardware, "deviceId"), field(hardware, 7))
    os_id = kv(os, "deviceId")
    newer_id = F.when(F.coalesce(os_id, F.lit("")) != "", os_id).otherwise(group_id)
    imei = F.regexp_extract(os, r"DeviceId\(IMEI\):(\d+)", 1)
    old_id = (
        F.when(F.length(imei) > 0, imei)
        .when(F.length(group_id) != 13, group_id)
        .otherwise(F.lit(""))
    )
    return F.when(is_windows, windows_id).when(newer, newer_id).otherwise(old_id)


def resolve_device(events: DataFrame) -> DataFrame:
    """Adds ``device_id``, and ``os_clean``/``hardware_clean`` (NULL for old non-Windows clients)."""
    os, hw = F.col("os"), F.col("hardware")
    keeps = (F.instr(os, "Windows") > 0) | (F.col("log_version").try_cast("double") > 1)
    return (
        events.withColumn("device_id", device_expr(os, hw, F.col("log_version"), F.col("group_id")))
        .withColumn("os_clean", F.when(keeps, os))
        .withColumn("hardware_clean", F.when(keeps, hw))
    )


def remap_codes(
    events: DataFrame,
    aliases: DataFrame,
    partner_channel: str = "partner_click",
    partner_product: str = "2105",
    company_col: str = "company",
    product_col: str = "product_id",
    item_col: str | None = None,
) -> DataFrame:
    """Canonical channel (alias kind ``company``), then the channel that forces a
    product; optionally the legacy item id (alias kind ``tbid``) into ``item_out``."""
    out = apply_alias(events, aliases, "company", company_col, "_company_out")
    out = out.withColumn(
        "_product_out",
        F.when(F.col("_company_out") == partner_channel, F.lit(partner_product)).otherwise(F.col(product_col)),
    )
    if item_col is not None:
        out = apply_alias(out, aliases, "tbid", item_col, "item_out")
    return (
        out.drop(company_col, product_col)
        .withColumnRenamed("_company_out", company_col)
        .withColumnRenamed("_product_out", product_col)
    )


def dedupe_events(events: DataFrame, keys=DEDUPE_KEY, order: list[str] | None = None, filled: str | None = None) -> DataFrame:
    """One row per key (NULLs equal), keeping the least ``order`` tuple (default: id).

    Device is not part of the key. Built as a struct ``min`` so repeats collapse
    map-side before the shuffle. For ``filled`` see :func:`top_row_per_key`.
    """
    order = order or ["id"]
    return top_row_per_key(events, list(keys), order, newest=False, filled=filled)


def clean_rows(
    raw: DataFrame, ip_ranges: DataFrame, aliases: DataFrame, s: RunSettings = DEFAULTS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean the given raw rows, whatever their day.

    Of ``CLEAN_COLUMNS`` only ``columns`` are made (``None``: all). What they do
    not need is neither read nor shuffled, and addresses are looked up only for
    geography.
    """
    wanted = [c for c in CLEAN_COLUMNS if columns is None or c in columns]
    carried = dict.fromkeys([*DEDUPE_KEY, "id", *(r for c in wanted for r in CARRIED_FOR.get(c, [c]))])
    rows = filter_events(raw, s.noise_product, s.noise_action)
    order = ["id"]
    if "device_id" in carried:
        # Resolved first, as it is far shorter than the strings it comes from. Of repeats
        # under one id, the row with the most of these strings counts.
        missing = sum((F.isnull(c).cast("int") for c in ("os", "hardware", "log_version")), F.lit(0))
        rows = rows.withColumn("_missing", missing).withColumn(
            "device_id", device_expr(F.col("os"), F.col("hardware"), F.col("log_version"), F.col("group_id"))
        )
        order.append("_missing")
    out = dedupe_events(rows.select(*carried, *order[1:]), order=order)
    if "company" in carried:
        out = remap_codes(out, aliases, s.partner_channel, s.partner_product)
    if "event_date" in wanted:
        out = out.withColumn("event_date", utc_date(F.col("start_time")))
    if set(GEOGRAPHY) & set(wanted):
        out = geolocate(out, ip_ranges)
    return out.select(*wanted)


def clean_events(
    raw: DataFrame,
    ip_ranges: DataFrame,
    aliases: DataFrame,
    first_day: str | dt.date,
    last_day: str | dt.date | None = None,
    settings: RunSettings = DEFAULTS,
    keep_days: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean event fact for every event day in ``[first_day, last_day]``.

    Event day D is built from the loads D .. D + keep_days - 1 (later loads are
    too late and dropped). Filters on the load key and start time reach the
    Parquet scan. ``columns`` of ``CLEAN_COLUMNS`` are returned (see :func:`clean_rows`).
    """
    keep = settings.keep_days if keep_days is None else keep_days
    first = _d(first_day)
    last = _d(last_day) if last_day is not None else first
    rows = raw.where(
        F.col("put_date").between(_key(first), _key(last + dt.timedelta(days=keep - 1)))
        & (F.col("start_time") >= _ms(first))
        & (F.col("start_time") < _ms(last + dt.timedelta(days=1)))
    )
    rows = assign_event_date(rows, keep).drop("load_date", "event_date")
    return clean_rows(rows, ip_ranges, aliases, settings, columns)


def clean_events_month(
    raw: DataFrame, ip_ranges: DataFrame, aliases: DataFrame, month: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Monthly backfill: every event day of ``month`` (``YYYY-MM``) rebuilt from the
    loads of that month only; rows loaded after the month are not used."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    rows = raw.where(
        F.col("put_date").between(_key(first), _key(nxt - dt.timedelta(days=1)))
        & (F.col("start_time") >= _ms(first))
        & (F.col("start_time") < _ms(nxt))
    )
    return clean_rows(rows, ip_ranges, aliases, settings)


def raw_item(obj: Column) -> Column:
    """Item id named by an event's object, by first match: ``[Id:{X}...`` gives X; a
    comma gives the 2nd field; a leading ``{`` gives the next 13 characters; else the
    object itself."""
    return (
        F.when(obj.startswith("[Id:{"), F.substring_index(F.substring(obj, 6, 1 << 30), "}", 1))
        .when(F.instr(obj, ",") > 0, field(obj, 2))
        .when(obj.startswith("{"), F.substring(obj, 2, 13))
        .otherwise(obj)
    )


def resolve_items(
    events: DataFrame, aliases: DataFrame, item_changes: DataFrame, obj_col: str = "passive_obj"
) -> DataFrame:
    """Adds ``raw_item``, ``item_id`` and the six item attributes.

    ``raw_item`` is the id that the object names (see :func:`raw_item`);
    ``item_id`` maps legacy ids (alias kind ``tbid``); the attributes come from
    the current item, NULL when there is none.
    """
    out = apply_alias(events.withColumn("raw_item", raw_item(F.col(obj_col))), aliases, "tbid", "raw_item", "item_id")
    items = current_state(item_changes, ["id"]).select(
        F.col("id").alias("_iid"), "stage", "grade", "subject", "volume", "year", "publisher"
    )
    drop = [c for c in ("stage", "grade", "subject", "volume", "year", "publisher") if c in out.columns]
    return out.drop(*drop).join(items, F.col("item_id") == F.col("_iid"), "left").drop("_iid")


def profile_clients(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``dpi``, ``model``, ``brand``, ``os_family``, ``carrier``, ``network``
    from the client strings (meant for version-2 events)."""
    hw, os = F.col("hardware"), F.col("os")
    mtype = kv(hw, "m-type")
    os_name = kv(os, "os")
    ctype = F.upper(kv(os, "c-type"))
    windows_head = F.regexp_extract(os_name, r"^(.*?\d+\.\d+)", 1)
    out = (
        events.withColumn("dpi", F.upper(kv(hw, "dpi")))
        .withColumn("model", F.upper(mtype))
        .withColumn("_mtype", mtype)
        .withColumn(
            "os_family",
            F.when(os_name.contains("iOS") | os_name.contains("iPhone"), F.lit("IOS"))
            .when(os_name.contains("Windows"), F.upper(F.when(windows_head != "", windows_head).otherwise(os_name)))
            .otherwise(F.lit("ANDROID")),
        )
        .withColumn(
            "carrier",
            F.when(ctype.contains("SKYLINK"), F.lit("SKYLINK"))
            .when(ctype.contains("TELLUS") | ctype.contains("TLS"), F.lit("TELLUS"))
            .when(ctype.contains("ORBIT"), F.lit("ORBIT"))
            .otherwise(ctype),
        )
        .withColumn("_net", F.upper(kv(os, "net-type")))
        .withColumn("_cnet", kv(os, "c-net-type"))
    )
    out = apply_alias(out, aliases, "brand", "_mtype", "_brand")
    out = apply_alias(out, aliases, "connect", "_cnet", "_conn")
    conn = F.upper(F.col("_conn"))
    return (
        out.withColumn("brand", F.upper(F.col("_brand")))
        .withColumn(
            "network",
            F.when(F.coalesce(F.col("_net"), F.lit("")) != "", F.col("_net"))
            .when(F.coalesce(conn, F.lit("")) != "", conn),
        )
        .drop("_mtype", "_brand", "_net", "_cnet", "_conn")
    )


def sample_by_hour(
    events: DataFrame, target: int | None = None, seed: int = 42, per_million: int = 20_000,
    slack_sd: float = 6.0, slack_rows: int = 20, max_broadcast_hours: int = 200_000,
) -> DataFrame:
    """Seeded proportional sample stratified by UTC hour of ``start_time``.

    Quota per hour = max(1, round(target × hour rows / total)), capped at the
    hour's rows; ``target`` defaults to ``per_million`` per million rows. Each
    hour gives exactly its quota: the events with the smallest seeded hash ``u``
    (uniform in [0, 1)). Rows that repeat an id and start time are one event,
    and its copies are drawn only in an hour with fewer events than its quota.

    No task ranks a whole hour or a whole quota. With about n events and quota
    q, events with ``u`` below (q - slack)/n are taken outright and only the
    band up to (q + slack)/n is ranked, where slack = ``slack_sd``·√q +
    ``slack_rows`` and n is widened by the error of its estimate; the band
    holds the q-th smallest hash except with vanishing probability. An hour
    where it does not is ranked in full, so the result is exact either way.
    Adds ``hour``.
    """
    from pyspark.sql import Window

    from classpulse.session import materialize

    rows = events.where(F.col("start_time").isNotNull()).withColumn(
        "hour", utc_hour_start(F.col("start_time"))
    ).withColumn(
        "_u",
        (F.pmod(F.xxhash64(F.col("id"), F.col("start_time"), F.lit(seed)), F.lit(1 << 53)))
        / F.lit(float(1 << 53)),
    )
    # Pass 1: rows per hour, then quotas and hash thresholds (one row per hour).
    rsd = 0.02
    hours = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("_n"), F.approx_count_distinct("_u", rsd).alias("_events"))
    total = F.sum("_n").over(Window.partitionBy())
    tgt = F.round(total * F.lit(per_million) / F.lit(1_000_000)) if target is None else F.lit(target)
    slack = F.sqrt(F.col("_quota")) * slack_sd + slack_rows
    quotas = hours.withColumn(
        "_quota", F.least(F.greatest(F.lit(1), F.round(tgt * F.col("_n") / total)), F.col("_n")).cast("long")
    ).withColumn("_lo", F.greatest(F.lit(0.0), (F.col("_quota") - slack) / (F.col("_events") * (1 + 5 * rsd)))).withColumn(
        "_hi", F.least(F.lit(1.0), (F.col("_quota") + slack) / (F.col("_events") * (1 - 5 * rsd)))
    ).select("hour", "_quota", "_lo", "_hi")
    quotas = materialize(quotas)
    # Corrupt client clocks can add hours without end, so their number is checked before broadcasting.
    small = F.broadcast if quotas.count() <= max_broadcast_hours else lambda df: df
    # Pass 2: the candidates below each hour's upper threshold, about the size of the sample.
    event = ["hour", "id", "start_time"]
    below = rows.join(small(quotas), "hour").where(F.col("_u") < F.col("_hi"))
    cands = materialize(top_row_per_key(below, event, ["put_date"], newest=False))
    sure = F.col("_u") < F.col("_lo")
    counts = quotas.join(
        cands.groupBy("hour").agg(
            F.sum(F.when(sure, 1).otherwise(0)).alias("_c_sure"), F.sum(F.when(sure, 0).otherwise(1)).alias("_c_band")
        ),
        "hour", "left",
    ).fillna(0, ["_c_sure", "_c_band"])
    ok = (F.col("_c_sure") <= F.col("_quota")) & (F.col("_quota") <= F.col("_c_sure") + F.col("_c_band"))
    plan = counts.select("hour", ok.alias("_ok"), (F.col("_quota") - F.col("_c_sure")).alias("_need"))
    c = cands.join(small(plan), "hour")
    order = ["_u", "id"]
    taken = c.where(F.col("_ok") & sure)
    band_pick = c.where(F.col("_ok") & ~sure).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("hour").orderBy(*order))
    ).where(F.col("_rank") <= F.col("_need"))
    # Hours whose band missed the quota-th hash (vanishingly rare) are ranked in
    # full; with no such hour the join side is empty and the read is skipped.
    missed = small(plan.where(~F.col("_ok")).select("hour"))
    full_pick = rows.join(missed, "hour", "left_semi").join(small(quotas), "hour").withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*event).orderBy("put_date"))
    ).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("hour").orderBy("_copy", *order))
    ).where(F.col("_rank") <= F.col("_quota"))
    drop = ["_u", "_quota", "_lo", "_hi", "_ok", "_need", "_copy", "_rank"]
    parts = [df.drop(*[d for d in drop if d in df.columns]) for df in (taken, band_pick, full_pick)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def events_as_maps(events: DataFrame, id_col: str = "id") -> DataFrame:
    """Each row as ``(id, fields)`` where ``fields`` maps every column name to its
    text value, NULL written as ``''``."""
    pairs = []
    for c in events.columns:
        pairs += [F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return events.select(F.col(id_col), F.create_map(*pairs).alias("fields"))
