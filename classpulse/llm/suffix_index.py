"""An index of suffixes that stays between batches of documents.

Removing byte strings that stand in more than one place needs all documents at
once. With the index, a new batch is compared only with documents that it shares
something with, and the outcome is the same as for all documents together.

The index is a logarithmic family of levels in a shared folder. A level is a
table of suffixes, sorted by the fingerprint of their leading bytes; per
stretch of text that such a suffix stands in, it names the first and last
document with that stretch, so a stretch in a million documents is one row. Every
batch is merge-scanned against the levels and then becomes a level itself,
together with those that are no more than twice its size, so n batches make at
most about log2(n) levels and each row is written that often.

A level ``level=<first>-<last>`` holds the batches first to last and replaces the
levels within this range from the moment its ``_SUCCESS`` marker exists, which
Spark writes last. An addition that stops part way therefore changes nothing and
is simply run again. Replaced levels are no longer read and may be removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import byte_dedup
from classpulse.llm import textblocks as tb
from classpulse.session import materialize

ENTRY = "key long, head long, stretch long"


@dataclass(frozen=True)
class Level:
    """The table of suffixes of the batches ``first`` .. ``last``."""

    path: str
    first: int
    last: int


def stored_levels(spark: SparkSession, folder: str) -> list[Level]:
    """The levels that make up the index in ``folder``, oldest first; none if it is new."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/level=*/_SUCCESS")
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in files.globStatus(root) or []:
        path = status.getPath().getParent()
        first, last = path.getName().removeprefix("level=").split("-")
        found.append(Level(path.toString(), int(first), int(last)))
    current: list[Level] = []
    for level in sorted(found, key=lambda x: (x.first, -x.last)):
        if not current or level.first > current[-1].last:
            current.append(level)
    return current


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (key, id, text); rows that repeat whole share a key."""
    columns = [F.col(f"`{c}`") for c in (id_column, text_column)]
    return docs.select(F.xxhash64(*columns).alias("key"), columns[0].alias("id"), columns[1].alias("text"))


def _entries(texts: DataFrame, length: int) -> DataFrame:
    """Rows (key, head, stretch): indexed suffixes of each document."""

    def find(batches):
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                _, first, _, heads, stretches = byte_dedup.indexed_suffixes(b, length)
                text = np.searchsorted(b.offsets, first, side="right") - 1
                keys = batch["key"].take(pa.array(text + b.first))
                columns = [keys, pa.array(heads.view(np.int64)), pa.array(stretches.view(np.int64))]
                yield pa.record_batch(columns, names=["key", "head", "stretch"])

    return texts.where(F.octet_length("text") >= length).select("key", "text").mapInArrow(find, ENTRY)


def _with_heads(spark: SparkSession, levels: list[Level], heads: DataFrame) -> DataFrame:
    """Merge-scan: the stretches of all levels whose suffix is among ``heads``."""
    scans = [spark.read.parquet(level.path).join(heads, "head", "left_semi") for level in levels]
    return reduce(DataFrame.unionByName, scans)


def _store(batch: DataFrame, levels: list[Level], folder: str, number: int) -> None:
    """Write the suffixes of a batch as a level, merged with the newest levels of similar size."""
    spark, rows, first = batch.sparkSession, batch.count(), number
    for level in reversed(levels):
        known = spark.read.parquet(level.path)
        size = known.count()
        if size > 2 * rows:
            break
        batch, rows, first = batch.unionByName(known), rows + size, level.first
    if first < number:
        batch = batch.groupBy("head", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    # Ranges of both columns also split a suffix that stands in very many stretches.
    batch.repartitionByRange("head", "stretch").sortWithinPartitions("head", "stretch").write.mode("overwrite").parquet(
        f"{folder}/level={first}-{number}"
    )


def add_batch(
    docs: DataFrame,
    earlier: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 400,
    with_text: bool = False,
) -> DataFrame:
    """Deduplicate a batch of documents against all ``earlier`` ones and add it to the index in ``folder``.

    Returns the columns of ``byte_dedup.deduplicate_bytes`` and ``is_new``, with a row
    for each document of the batch and for each earlier document that may have
    lost more bytes to it. Put in place of the earlier results of these
    documents, they make up the result for all documents at once.

    ``earlier`` are the documents of all batches in the index, unchanged, and
    ``length`` must stay the same. Only those that share a suffix with the batch, or with a document
    whose result may change, are compared again; the others are only read. A NULL text is empty and a
    NULL id is kept; rows that repeat an id are told apart by their text; rows that repeat whole
    are copies of each other; an empty batch gives an empty result. Texts of any length are
    indexed whole. Other columns are not looked at, whatever their names.
    """
    spark = docs.sparkSession
    levels = stored_levels(spark, folder)
    number = levels[-1].last + 1 if levels else 0
    new, old = (_keyed(d, id_column, text_column) for d in (docs, earlier))
    batch = materialize(_entries(new, length).groupBy("head", "stretch").agg(F.min("key").alias("low"), F.max("key").alias("high")))
    judged = new.withColumn("is_new", F.lit(True))
    compared = new
    if levels:
        heads = batch.select("head").distinct()
        # What stands in two documents is gone from both already; only a stretch with one document can lose more.
        alone = _with_heads(spark, levels, heads).where("low = high").select(F.col("low").alias("key")).distinct()
        touched = materialize(old.join(alone, "key", "left_semi"))
        judged = judged.unionByName(touched.withColumn("is_new", F.lit(False)))
        heads = heads.union(_entries(touched, length).select("head")).distinct()
        partners = _with_heads(spark, levels, heads).select(F.explode(F.array("low", "high")).alias("key")).distinct()
        compared = new.unionByName(old.join(partners, "key", "left_semi"))
    # Rows that repeat whole have equal results.
    results = byte_dedup.deduplicate_bytes(materialize(compared), "key", "text", length, with_text).dropDuplicates(["doc_id"])
    results = judged.select("key", "id", "is_new").join(results.withColumnRenamed("doc_id", "key"), "key")
    path = f"{folder}/results/{number}-{uuid.uuid4().hex}"
    results.withColumnRenamed("id", "doc_id").drop("key").write.parquet(path)
    _store(batch, levels, folder, number)
    return spark.read.parquet(path)
