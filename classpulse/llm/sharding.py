"""Deal documents into shards of near-equal bytes that each hold similar documents.

A k-d tree over the documents' metadata: a set of documents is split along the
dimension in which it is widest, at the weighted median of the documents' sizes,
and its parts are split again until each is one shard. Readers that want one
language, source or length then open few shards.

All sets of a level are split at once. A median is found by summing bytes over 4096
ranges of the dimension and looking closer at the range that holds it, so Spark
only ever adds up numbers, and the program that plans the splits sees one row per
shard. Documents with equal metadata, however many, are told apart by a number of
their own, so a frequent source is split like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.session import materialize

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Ranges of a dimension that are summed at a time.
RANGES = 4096
#: A range of at most this share of a shard is not looked at more closely.
CLOSE_ENOUGH = 0.001


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``keep`` of every document with its ``size``, ``shard`` and ``slot``.

    Give either the number of ``shards`` or their ``target_bytes``. ``size`` is the
    bytes of the text in UTF-8 plus 16. ``slot`` counts a shard's documents from 0 in
    the order of the table. Shards differ by about the largest document, at most by one for each level of the tree.

    Defined cases: a missing text is empty; missing metadata come first in their
    dimension; repeated rows are separate documents; fewer documents than shards
    leave shards empty; an empty table gives no rows; texts may be of any length. Columns of ``docs``
    called ``size``, ``shard`` or ``slot`` are read as dimensions if asked for and otherwise ignored.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(OVERHEAD)
    rows = materialize(
        docs.select(
            F.struct(*keep).alias("kept"),
            size.cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
            F.lit(0).alias("shard"),
            *[_value(F.col(d), docs.schema[d].dataType).alias(f"value{i}") for i, d in enumerate(dimensions)],
        )
    )
    # A place in a dimension: the value first, then a number that tells equal ones apart.
    places = [F.col(f"value{i}") * (1 << 31) + F.shiftrightunsigned(F.xxhash64("row"), 33) for i in range(len(dimensions))]
    rows = rows.select("kept", "size", "row", "shard", F.array(*places).alias("places"))
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    slot = F.row_number().over(Window.partitionBy("shard").orderBy("row")) - 1
    return _split(rows, shards, len(dimensions)).select("kept.*", "size", F.col("shard").cast("int").alias("shard"), slot.cast("long").alias("slot"))


def _value(column: Column, kind: T.DataType) -> Column:
    """A dimension's value as a whole number under 2^31: numbers in order, on a logarithmic scale; others by hash."""
    if isinstance(kind, T.NumericType):
        number = F.nanvl(column.cast("double"), F.lit(None).cast("double"))
        scaled = (F.signum(number) * F.log1p(F.abs(number)) + 710) / 1420
        return F.coalesce((F.least(scaled, F.lit(1.0)) * ((1 << 31) - 1)).cast("long"), F.lit(0))
    return F.when(column.isNull(), 0).otherwise(F.shiftrightunsigned(F.xxhash64(column.cast("string")), 33))


def _split(rows: DataFrame, shards: int, dimensions: int) -> DataFrame:
    """Fills ``shard``. Until a set is one shard, ``shard`` is the first of those it will become."""
    parts = {0: shards}
    whole = None
    while any(n > 1 for n in parts.values()):
        extents = [f(F.col("places")[i]).alias(f"{name}{i}") for i in range(dimensions) for name, f in (("min", F.min), ("max", F.max))]
        found = rows.groupBy("shard").agg(F.sum("size").alias("size"), *extents).collect()
        if whole is None:
            if not found:
                return rows
            whole = found[0]
        searches = {}
        for part in found:
            n = parts[part["shard"]]
            if n > 1:
                width, at = max(
                    ((part[f"max{i}"] - part[f"min{i}"]) / max(1, whole[f"max{i}"] - whole[f"min{i}"]), -i) for i in range(dimensions)
                )
                searches[part["shard"]] = _Search(-at, part[f"min{-at}"], part[f"max{-at}"], part["size"] * (n // 2) / n)
        _find_medians(rows, searches, CLOSE_ENOUGH * whole["size"] / shards)
        cuts = [(first, s.dimension, s.low, parts[first] // 2) for first, s in searches.items()]
        cuts = _table(rows, cuts, ("shard", "dimension", "cut", "left_shards"))
        # At most one row per shard.
        rows = rows.join(F.broadcast(cuts), "shard", "left").select(
            "kept", "size", "row", "places",
            F.when(F.expr("get(places, dimension) >= cut"), F.col("shard") + F.col("left_shards")).otherwise(F.col("shard")).alias("shard"),
        )
        parts = {
            start: size
            for first in searches
            for start, size in ((first, parts[first] // 2), (first + parts[first] // 2, parts[first] - parts[first] // 2))
        } | {first: n for first, n in parts.items() if first not in searches and n == 1}
    return rows


def _table(rows: DataFrame, values: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """A small table of the splits. Sent as Arrow, it becomes part of the plan and needs no job of its own."""
    table = pa.table(dict(zip(names, map(pa.array, zip(*values)))))
    return rows.sparkSession.createDataFrame(table).withColumns({c: F.col(c).cast("int") for c in ("shard", "dimension")})


class _Search:
    """The search for one set's median: it lies in [low, high], ``wanted`` bytes above low."""

    def __init__(self, dimension: int, low: int, high: int, wanted: float) -> None:
        self.dimension, self.low, self.high, self.wanted = dimension, low, high, wanted
        self.done = False


def _find_medians(rows: DataFrame, searches: dict[int, _Search], close: float) -> None:
    """Narrow all searches until ``low`` is the first place right of the cut."""
    while active := [(first, s.dimension, s.low, s.high, s.wanted) for first, s in searches.items() if not s.done]:
        spans = _table(rows, active, ("shard", "dimension", "low", "high", "wanted"))
        place = F.expr("get(places, dimension)")
        ranges = (
            rows.join(F.broadcast(spans), "shard")  # at most one row per shard
            .withColumn("place", place)
            .where("place between low and high")
            .groupBy("shard", "wanted", F.expr(f"(place - low) div ((high - low) div {RANGES} + 1)").alias("range"))
            .agg(F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"))
        )
        upto = F.sum("size").over(Window.partitionBy("shard").orderBy("range"))
        crossed = ranges.withColumn("upto", upto).where("upto >= wanted and upto - size < wanted")
        for r in crossed.collect():
            search, below = searches[r["shard"]], r["upto"] - r["size"]
            search.low, search.high, search.wanted = r["low"], r["high"], search.wanted - below
            if r["low"] == r["high"] or r["size"] <= close:
                search.done = True
                if search.wanted * 2 > r["size"]:
                    search.low = r["high"] + 1
