"""Items read by the same people: for each item the others whose readers overlap most.

Two items score common / sqrt(readers of one x readers of the other). Pairing the
items of each reader would give the square of the catalogue for an account that
opened everything, so sets of readers are compared instead, and the pairs counted stay in a task's memory:

* Items with exactly the same readers are compared once, as one set.
* Sets are grouped by size. As two sets share at most the smaller one, the sizes
  alone bound their score. Each set is first compared with its own group, which
  gives ten good scores, then only with groups that could hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import materialize

#: Readers that the sets of one group have together, about; a larger single set is a group of its own.
GROUP_READERS = 2_000_000
#: Readers of a set that travel in one row.
ROW_READERS = 100_000
#: Size classes per doubling of readers.
SIZE_STEPS = 4


def related_items(reads: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items with the greatest score for each item: (item_id, rank, related_item, common, score).

    ``reads`` has one or more rows (item_id, reader) for each reader of an item.
    Only items with a common reader are related; ties go to the first item id.
    Scores are rounded to 6 places. Readers are told apart by a 64-bit hash.
    """
    reads = materialize(reads.where("item_id is not null and reader is not null").select("item_id", F.xxhash64("reader").alias("reader")).distinct())
    sets = ["readers", "mark1", "mark2"]
    items = reads.groupBy("item_id").agg(
        F.count("*").alias("readers"), F.bit_xor("reader").alias("mark1"), F.bit_xor(F.xxhash64("reader")).alias("mark2")
    )
    alike = Window.partitionBy(*sets)
    items = materialize(
        items.withColumn("first", F.min("item_id").over(alike)).withColumn("place", F.row_number().over(alike.orderBy("item_id")))
    )
    firsts = items.where("place = 1").withColumn("size_class", F.floor(F.log2("readers") * SIZE_STEPS).cast("int"))
    classes = firsts.groupBy("size_class").agg(
        F.sum("readers").alias("total"), F.min("readers").alias("least"), F.max("readers").alias("most")
    ).withColumn("parts", F.ceil(F.col("total") / GROUP_READERS).cast("int"))
    classes = materialize(classes)  # A few rows per doubling of readers.
    part = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    firsts = firsts.join(F.broadcast(classes), "size_class").select(
        "first", "readers", F.struct("size_class", part.alias("part")).alias("home")
    )
    pieces = reads.join(firsts, F.col("item_id") == F.col("first")).groupBy(
        "first", "readers", "home", F.pmod("reader", F.ceil(F.col("readers") / ROW_READERS)).alias("piece")
    )
    pieces = materialize(pieces.agg(F.collect_list("reader").alias("ids")))

    at_home = _compare(pieces, pieces.withColumn("group", F.col("home")), top)
    enough = at_home.groupBy("first").agg(F.when(F.count("*") >= top, F.min("score")).otherwise(0.0).alias("reached"))
    ratio = F.least("readers", "most") / F.greatest("readers", "least")
    bound = F.sqrt(F.least(ratio, F.lit(1.0))) + 1e-6
    visits = (
        firsts.join(enough, "first", "left")
        .join(F.broadcast(classes), bound >= F.coalesce("reached", F.lit(0.0)))
        .select("first", F.explode(F.expr("transform(sequence(0, parts - 1), part -> struct(size_class, part))")).alias("group"))
        .where("group <> home")
    )
    away = _compare(pieces, pieces.join(visits, "first"), top)

    # From sets back to items: every item of a set can relate to every other one with the same score.
    members = items.where(F.col("place") <= top + 1).select(F.col("first").alias("other"), F.col("item_id").alias("related_item"))
    same = firsts.select("first", F.col("first").alias("other"), F.col("readers").alias("common"), F.lit(1.0).alias("score"))
    found = at_home.unionByName(away).unionByName(same).join(members, "other")
    best = F.row_number().over(Window.partitionBy("first").orderBy(F.desc("score"), "related_item"))
    found = found.withColumn("place", best).where(F.col("place") <= top + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "related_item"))
    return (
        items.select("item_id", "first").join(found, "first").where("item_id <> related_item")
        .withColumn("rank", rank).where(F.col("rank") <= top)
        .select("item_id", "rank", "related_item", "common", "score")
    )


def _compare(residents: DataFrame, visitors: DataFrame, top: int) -> DataFrame:
    """The ``top`` best sets for each visiting set among the sets at home in the group that it visits."""
    columns = ["group", "visiting", "first", "readers", "piece", "ids"]
    both = residents.withColumn("group", F.col("home")).withColumn("visiting", F.lit(False)).select(*columns).unionByName(
        visitors.withColumn("visiting", F.lit(True)).select(*columns)
    )
    # Each task reads a group's residents, then one visitor after the other.
    ordered = both.repartition("group").sortWithinPartitions(*columns[:-1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, home, visitor = None, _Home(), None
        for batch in batches:
            rows: list[tuple] = []
            ids = batch.column(5)
            numbers, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            keys = zip(*(batch.column(i).to_pylist() for i in range(4)))
            for i, (at, visiting, first, readers) in enumerate(keys):
                if visitor and (at != group or first != visitor[0]):
                    rows += home.best(*visitor, top)
                    visitor = None
                if at != group:
                    group, home = at, _Home()
                here = numbers[offsets[i] : offsets[i + 1]]
                if not visiting:
                    home.add(first, readers, here)
                else:
                    visitor = visitor or (first, readers, home.nobody())
                    home.count(here, visitor[2])
            yield _found(rows)
        if visitor:
            yield _found(home.best(*visitor, top))

    return ordered.mapInArrow(compare, "first string, other string, common long, score double")


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.string(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["first", "other", "common", "score"])


class _Home:
    """The sets of one group, as a list of (reader, set) sorted by reader."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.sizes: list[int] = []
        self.pieces: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []
        self.readers: np.ndarray | None = None

    def add(self, first: str, readers: int, ids: np.ndarray) -> None:
        if not self.names or self.names[-1] != first:
            self.names.append(first)
            self.sizes.append(readers)
        self.pieces.append(ids.copy())
        self.owners.append(np.full(len(ids), len(self.names) - 1, dtype=np.int32))

    def nobody(self) -> np.ndarray:
        """A count of 0 for each set; the list is complete by now and gets sorted."""
        if self.readers is None:
            readers = np.concatenate(self.pieces) if self.pieces else np.zeros(0, dtype=np.int64)
            order = np.argsort(readers, kind="stable")
            self.readers = readers[order]
            self.owner = np.concatenate(self.owners)[order] if self.owners else np.zeros(0, dtype=np.int32)
            self.pieces, self.owners = [], []
        return np.zeros(len(self.names), dtype=np.int64)

    def count(self, ids: np.ndarray, common: np.ndarray) -> None:
        """Add to ``common`` how many of ``ids`` each set holds."""
        low, high = np.searchsorted(self.readers, ids, "left"), np.searchsorted(self.readers, ids, "right")
        held = high - low
        places = np.repeat(low - np.cumsum(held) + held, held) + np.arange(held.sum())
        common += np.bincount(self.owner[places], minlength=len(common))

    def best(self, first: str, readers: int, common: np.ndarray, top: int) -> list[tuple]:
        score = np.floor(common / np.sqrt(float(readers) * np.array(self.sizes, dtype=float)) * 1e6 + 0.5) / 1e6
        # Sets came in the order of their names, so a stable sort leaves ties in it.
        order = [i for i in np.argsort(-score, kind="stable")[: top + 1] if common[i] and self.names[i] != first]
        return [(first, self.names[i], int(common[i]), float(score[i])) for i in order[:top]]
