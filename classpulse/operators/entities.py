"""Entities and dimensions: current users, regions, organisations, items, areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.frames import current_state, top_row_per_key, version_of


def read_change_log(changes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Every load of a change log up to ``as_of`` (``yyyyMMdd``; the bootstrap key
    sorts first), with ``version`` = numeric ``row_timestamp`` (NULL if not digits)."""
    out = changes if as_of is None else changes.where(F.col("put_date") <= as_of)
    return out.withColumn("version", version_of())


ACCOUNT_KEYS = ["user_id", "product_id", "company"]


def account_changes(
    changes: DataFrame, day_key: str, partner_channel: str = "partner_click", partner_product: str = "2105"
) -> DataFrame:
    """Account versions loaded up to ``day_key`` under their final keys: a
    tenant-prefixed id ``schNN_<id>`` becomes its 2nd ``_`` token, and the partner
    channel forces its product."""
    uid = F.col("user_id")
    return changes.where(F.col("put_date") <= day_key).withColumn(
        "user_id", F.when(F.instr(uid, "_") > 0, F.try_element_at(F.split(uid, "_"), F.lit(2))).otherwise(uid)
    ).withColumn(
        "product_id",
        F.when(F.col("company") == partner_channel, F.lit(partner_product)).otherwise(F.col("product_id")),
    )


def current_users(
    changes: DataFrame, day_key: str, partner_channel: str = "partner_click", partner_product: str = "2105"
) -> DataFrame:
    """Current accounts as of load day ``day_key``: the newest live row per (user, product, channel)."""
    return current_state(account_changes(changes, day_key, partner_channel, partner_product), ACCOUNT_KEYS)


def validity_intervals(
    changes: DataFrame, keys: Sequence[str], values: Sequence[str], live: Sequence[str] = ("1", "2")
) -> DataFrame:
    """Periods during which a key of a change log held the same ``values``.

    Each version holds from its ``row_timestamp`` (``valid_from``) to that of the
    next (``valid_to``, exclusive; NULL for the last). Versions that are not live
    end the key until a live one follows; adjoining live versions with equal
    values are one period. Of versions with the same time the last loaded counts.
    """
    keys, values = list(keys), list(values)
    rows = changes.select(*keys, *values, version_of().alias("valid_from"), "row_status", "put_date")
    rows = top_row_per_key(rows, [*keys, "valid_from"], [F.col("put_date")])
    state = F.struct(F.coalesce(F.col("row_status").isin(list(live)), F.lit(False)).alias("live"), *values)
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    rows = rows.withColumn("_state", state).withColumn("_before", F.lag("_state").over(by_time))
    turns = rows.where(~F.col("_state").eqNullSafe(F.col("_before")))
    turns = turns.withColumn("valid_to", F.lead("valid_from").over(by_time))
    return turns.where(F.col("_state.live")).select(*keys, *values, "valid_from", "valid_to")


def flatten_regions(regions: DataFrame, live: Sequence[str] = ("1", "2")) -> DataFrame:
    """Province/city/district rows for levels 1-3 of the region hierarchy.

    Level 2 needs a current level-1 parent; level 3 needs ``is_leaf='0'`` and a
    current level-2 parent with a current level-1 parent. Orphans drop; lower
    names are ``''``.
    """
    cur = current_state(regions, ["region_code"], live).select(
        "region_code", "region_name", "level", "parent_code", "is_leaf"
    )
    l1 = cur.where(F.col("level") == "1").select(F.col("region_code").alias("p_code"), F.col("region_name").alias("p_name"))
    l2 = cur.where(F.col("level") == "2")
    l3 = cur.where((F.col("level") == "3") & (F.col("is_leaf") == "0"))
    provinces = cur.where(F.col("level") == "1").select(
        "region_code", "level", F.col("region_name").alias("province"), F.lit("").alias("city"), F.lit("").alias("district")
    )
    cities_full = l2.join(l1, l2.parent_code == l1.p_code).select(
        "region_code", "level", F.col("p_name").alias("province"), F.col("region_name").alias("city")
    )
    cities = cities_full.withColumn("district", F.lit(""))
    c2 = cities_full.select(F.col("region_code").alias("c_code"), F.col("province").alias("c_prov"), F.col("city").alias("c_city"))
    districts = l3.join(c2, l3.parent_code == c2.c_code).select(
        "region_code", "level", F.col("c_prov").alias("province"), F.col("c_city").alias("city"),
        F.col("region_name").alias("district"),
    )
    return provinces.unionByName(cities).unionByName(districts)


def organization_dim(orgs: DataFrame, flat_regions: DataFrame, country: str) -> DataFrame:
    """Current organisations with the names of their region; constant ``country``.
    Organisations whose region does not resolve drop (inner join)."""
    cur = current_state(orgs, ["id"]).select("id", "name", "region_code")
    regions = flat_regions.select(F.col("region_code").alias("_rc"), "province", "city", "district")
    return cur.join(regions, F.col("region_code") == F.col("_rc")).select(
        "id", "name", "region_code", F.lit(country).alias("country"), "province", "city", "district"
    )


def published_items(item_changes: DataFrame, published_state: str = "110") -> DataFrame:
    """Current items in published state, names trimmed."""
    cur = current_state(item_changes, ["id"])
    return cur.where(F.col("s_state") == published_state).select(
        "id", F.trim(F.col("name")).alias("name"), "stage", "grade", "subject", "volume", "year", "publisher"
    )


def user_area(lifetime: DataFrame, users: DataFrame, org_dim: DataFrame, home_country: str) -> DataFrame:
    """Signed-in home-country lifetime visitors located by account and organisation.

    Left-joins the current account on (account, product, channel), then its
    organisation; each geography column takes the organisation's value when it
    has one. Still one row per (product, channel, account, device).
    """
    acct = F.col("active_user")
    base = lifetime.where((F.col("country") == home_country) & acct.isNotNull() & (acct != "")).select(
        "product_id", "company", "active_user", "device_id", "country", "province", "city", "district"
    )
    u = users.select(
        F.col("user_id").alias("_uid"), F.col("product_id").alias("_up"), F.col("company").alias("_uc"),
        F.col("org_id").alias("_org"),
    )
    o = org_dim.select(
        F.col("id").alias("_oid"), F.col("name").alias("org_name"), F.col("country").alias("_ocountry"),
        F.col("province").alias("_oprov"), F.col("city").alias("_ocity"), F.col("district").alias("_odist"),
    )
    j = base.join(
        u,
        (F.col("active_user") == F.col("_uid")) & (F.col("product_id") == F.col("_up")) & (F.col("company") == F.col("_uc")),
        "left",
    ).join(o, F.col("_org") == F.col("_oid"), "left")
    return j.select(
        "product_id", "company", "active_user", "device_id",
        F.coalesce("_ocountry", "country").alias("country"),
        F.coalesce("_oprov", "province").alias("province"),
        F.coalesce("_ocity", "city").alias("city"),
        F.coalesce("_odist", "district").alias("district"),
        "org_name",
    )


def dominant_area(area: DataFrame, keys: Sequence[str] = ("active_user", "product_id")) -> DataFrame:
    """Most frequent (country, province, city) per key; ties go to the smaller
    province, then city, NULL last. ``rows`` is the winning count."""
    keys = list(keys)
    counts = area.groupBy(*keys, "country", "province", "city").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(
        (-F.col("rows")).alias("a"), F.col("province").isNull().alias("b"), F.col("province").alias("c"),
        F.col("city").isNull().alias("d"), F.col("city").alias("e"), F.col("country").isNull().alias("f"),
        F.col("country").alias("g"), F.col("rows").alias("rows"),
    )
    best = counts.groupBy(*keys).agg(F.min(order).alias("_b"))
    return best.select(
        *keys, F.col("_b.g").alias("country"), F.col("_b.c").alias("province"), F.col("_b.e").alias("city"),
        F.col("_b.rows").alias("rows"),
    )


def conform_source(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Bring a source to a target schema by an ordered (target, SQL expression)
    mapping; an empty expression gives ``''``."""
    return df.select(*[(F.expr(e) if e.strip() else F.lit("")).cast("string").alias(t) for t, e in mapping])


def conform_sources(sources: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Union of several sources each brought to the same schema by its mapping."""
    out = None
    for df, mapping in sources:
        part = conform_source(df, mapping)
        out = part if out is None else out.unionByName(part)
    return out



def product_dim(codes: DataFrame, names: DataFrame | None = None, code_col: str = "product_id") -> DataFrame:
    """Distinct non-empty product codes with their parent (first 3 characters) and,
    when a ``(code, name)`` table is given, their name."""
    c = F.col(code_col)
    out = codes.where(c.isNotNull() & (c != "")).select(c.alias("code")).distinct()
    out = out.withColumn("parent", F.substring("code", 1, 3))
    if names is not None:
        out = out.join(names.select("code", "name"), "code", "left")
    else:
        out = out.withColumn("name", F.lit(None).cast("string"))
    return out.select("code", "name", "parent")


def channel_dim(channels: DataFrame, key_cols: Sequence[str] = ("key", "key_new", "key_old")) -> DataFrame:
    """Every non-empty channel key of the channel table (current, new and old
    keys unpivoted) with the channel name, one row per (key, name)."""
    rows = channels.select(F.explode(F.array(*[F.col(k) for k in key_cols])).alias("key"), "name")
    return rows.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


# Typed form of an exercise answer record (landed as text).
ANSWER_FIELDS = [
    ("id", "bigint"), ("user_id", "string"), ("answer_type", "string"), ("ctree_id", "string"),
    ("total_points", "double"), ("score", "double"), ("score_ext", "double"), ("time_consume", "double"),
    ("complete_status", "int"),
]


def answer_records(landed: DataFrame) -> DataFrame:
    """Exercise answers landed as text, typed; values that do not parse become NULL."""
    return landed.select(*[F.col(n).try_cast(t).alias(n) for n, t in ANSWER_FIELDS])


def lookup_dim(df: DataFrame, columns: Sequence[str], predicate: str | None = None) -> DataFrame:
    """A projected, optionally filtered copy of a small reference table (action
    dictionary, calendar, published items) for reports to join against."""
    out = df if predicate is None else df.where(F.expr(predicate))
    return out.select(*columns)


def exercise_results(answers: DataFrame) -> DataFrame:
    """Answers, accounts, finished answers and share of points per item and chapter.

    ``answers`` has one row per answer, as landed. Only finished answers with a
    plain number of points, out of more than 0, count for ``points_pct``.
    """
    def number(column: str) -> Column:
        text = F.regexp_replace(column, r"^\s+|\s+$", "")
        return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))

    finished = F.coalesce(F.col("complete_status") == "1", F.lit(False))
    rows = answers.withColumn("_score", number("score")).withColumn("_total", number("total_points"))
    scored = F.coalesce(finished & F.col("_score").isNotNull() & (F.col("_total") > 0), F.lit(False))
    return rows.groupBy("ctree_id", "rel_id").agg(
        F.count("*").alias("answers"), F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("accounts"),
        F.count_if(finished).alias("finished"), F.count_if(scored).alias("scored"),
        (100 * F.sum(F.when(scored, F.col("_score"))) / F.sum(F.when(scored, F.col("_total")))).alias("points_pct"),
    )
