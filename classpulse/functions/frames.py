"""Frame-level helpers: newest row per key, latest non-null values, grouping sets.

All reductions are aggregations over a struct (``max(struct(order, value))``),
which Spark combines map-side before the shuffle, so a key holding a large
share of the rows never lands whole in one task's memory the way a window
over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(order: Column | str, value: Column | str) -> Column:
    """Aggregate: ``value`` at the greatest ``order`` among rows where value is not NULL.

    Ties on ``order`` go to the greatest value. NULL only if every value is NULL.
    """
    order = F.col(order) if isinstance(order, str) else order
    value = F.col(value) if isinstance(value, str) else value
    packed = F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))
    return F.max(packed)["v"]


def count_values(columns: Sequence[str]) -> Column:
    """How many of ``columns`` are not NULL."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], newest: bool = True, filled: str | None = None
) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    Remaining ties go to the row with the fewest NULLs, then by the other
    columns, so the result is deterministic. Implemented as a struct max/min, which pre-aggregates
    map-side. An ``order`` given as a column name is carried once only.

    ``filled`` names a column that already counts each row's values (:func:`count_values`), for
    rows that were wider when it was made; it is not returned.
    """
    rest = [c for c in df.columns if c not in keys and c != filled]
    named = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    # Among rows tied on ``order`` the most complete one (fewest NULLs) wins.
    values = F.col(filled) if filled else count_values(rest)
    tiebreak = values if newest else -values
    packed = F.struct(
        *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
        tiebreak.alias("_filled"),
        *[F.col(c) for c in rest if c not in named],
    )
    pick = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_top"))
    return out.select(*keys, *[F.col("_top")[named.get(c, c)].alias(c) for c in rest]).select(*[c for c in df.columns if c != filled])


def version_of(col: str = "row_timestamp") -> Column:
    """A change-log version as a number; NULL when not all digits."""
    return F.when(F.col(col).rlike(r"^\d+$"), F.col(col).try_cast("bigint"))


def current_state(
    changes: DataFrame,
    keys: Sequence[str],
    live: Sequence[str] = ("1", "2"),
    as_of: str | None = None,
) -> DataFrame:
    """Current row per key of a change log.

    Takes the newest row per key by numeric ``row_timestamp`` (ties: greatest
    ``put_date``), **then** keeps it only if its ``row_status`` is live, so a
    delete hides every older version. ``as_of`` (``yyyyMMdd``) limits the loads
    read.
    """
    if as_of is not None:
        changes = changes.where(F.col("put_date") <= as_of)
    newest = top_row_per_key(changes, keys, [version_of(), F.col("put_date")])
    return newest.where(F.col("row_status").isin(list(live)))


def grouping_sets(
    df: DataFrame,
    columns: Sequence[str],
    sets: Sequence[Sequence[str]],
    aggs: Sequence[Column],
    gid: str = "gid",
) -> DataFrame:
    """Aggregate over explicit grouping sets; ``gid`` is Spark's grouping id.

    Bits of the id follow ``columns`` (first column = highest bit); a set
    leaves its absent columns NULL, and the id tells such a subtotal from a
    real NULL.
    """
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns])
    return grouped.agg(*aggs, F.grouping_id().alias(gid))


def grouping_sets_of_members(
    df: DataFrame, columns: Sequence[str], sets: Sequence[Sequence[str]], member: str, counted: str,
    sums: Sequence[str], gid: str = "gid",
) -> DataFrame:
    """As :func:`grouping_sets` for sums of whole numbers and a distinct count of ``member`` named ``counted``.

    A distinct count keeps every (group, member) pair apart until they are counted,
    so these pairs are what a cube over many sets costs. Here they are two numbers
    each, 64-bit hashes of the group and the member. The groups' values and sums,
    which add up before they travel, are built beside them and joined at the end.
    ``df`` is read twice, so it should be a stored table.
    """
    totals = grouping_sets(df, columns, sets, [F.sum(c).cast("long").alias(c) for c in sums], gid)
    ids = [sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in s) for s in sets]

    def group(gid_value, kept) -> Column:
        # A missing value and a left-out column differ by the grouping id; the place of each value counts too.
        values = [x for c in columns for x in (F.col(c).isNull(), F.col(c)) if c in kept]
        return F.xxhash64(F.lit(gid_value).cast("long"), *values)

    pairs = df.where(F.col(member).isNotNull()).select(
        F.xxhash64(member).alias("_member"), F.explode(F.array(*[group(i, s) for i, s in zip(ids, sets)])).alias("_group")
    )
    counts = pairs.distinct().groupBy("_group").agg(F.count("*").alias(counted))
    key = F.coalesce(*[F.when(F.col(gid) == i, group(i, s)) for i, s in zip(ids, sets)])
    joined = totals.withColumn("_group", key).join(counts, "_group", "left")
    return joined.withColumn(counted, F.coalesce(counted, F.lit(0))).drop("_group")


def subsets(items: Sequence[str]) -> list[list[str]]:
    """Every subset of ``items``, largest first, order kept inside each subset."""
    out: list[list[str]] = []
    n = len(items)
    for mask in range((1 << n) - 1, -1, -1):
        out.append([items[i] for i in range(n) if mask & (1 << (n - 1 - i))])
    return out


def alias_map(aliases: DataFrame, kind: str) -> DataFrame:
    """``(raw, canonical)`` of one kind of the alias table, one row per raw code."""
    return (
        aliases.where(F.col("kind") == kind)
        .groupBy("raw")
        .agg(F.min("canonical").alias("canonical"))
    )


def apply_alias(
    df: DataFrame, aliases: DataFrame, kind: str, raw: str, out: str, keep_raw: bool = True
) -> DataFrame:
    """Adds ``out`` = canonical of ``raw`` for ``kind``; unknown codes pass through.

    The alias table is a small lookup; Spark broadcasts it when its estimated
    size is under the broadcast threshold and shuffles otherwise.
    """
    m = alias_map(aliases, kind).withColumnRenamed("raw", "_raw").withColumnRenamed(
        "canonical", "_canon"
    )
    joined = df.join(m, F.col(raw) == F.col("_raw"), "left")
    value = F.coalesce(F.col("_canon"), F.col(raw)) if keep_raw else F.col("_canon")
    return joined.withColumn(out, value).drop("_raw", "_canon")
