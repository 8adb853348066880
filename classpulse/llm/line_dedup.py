"""Delete later copies of runs of lines.

A run of lines that also stands further up goes if it has enough words. Any such
run, however long, is made up of short stretches: from each of its lines on, or up
to it, the fewest lines that together have enough words. So every line names only
these two stretches, by their fingerprints; of those under one name the first in
document order stays and the others are later copies. Together, overlapping
copies make up the maximal repeated runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm import textblocks as tb

_WORD = r"[^\x20\x09-\x0D]+"


def shortest_stretches(block: tb.Block, least_words: int) -> tuple[np.ndarray, ...]:
    """Text, fingerprint, first and last line of the shortest stretches with ``least_words`` from and up to every line."""
    breaks = np.flatnonzero(block.data == 10)
    begin = np.sort(np.concatenate((block.offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((block.offsets[1:], breaks)))
    bounds = np.searchsorted(breaks, block.offsets) + np.arange(block.size + 1)
    text = np.repeat(np.arange(block.size), np.diff(bounds))
    found = tb.words(block)
    before = np.append(np.searchsorted(found.start, begin), len(found.start))  # words above each line
    line = np.arange(len(begin))
    stop = np.maximum(np.searchsorted(before, before[:-1] + least_words), line + 1)
    start = np.minimum(np.searchsorted(before, before[1:] - least_words, side="right") - 1, line)
    onward = stop <= bounds[text + 1]
    upward = start >= bounds[text]
    upward[upward] = stop[start[upward]] != line[upward] + 1  # not those found from their first line on
    first, stop = np.concatenate((line[onward], start[upward])), np.concatenate((stop[onward], line[upward] + 1))
    # An empty line must count too, so no line has the value 0.
    lines = tb.Fingerprints(tb.mix(tb.byte_fingerprints(block.data).of(begin, end) + np.uint64(1)))
    text = text[first]
    return text, lines.of(first, stop).view(np.int64), first - bounds[text], stop - 1 - bounds[text]


def repeated_stretches(docs: DataFrame, id_column: str, text_column: str, least_words: int) -> DataFrame:
    """Rows (id, text_key, first, last): line numbers of stretches that are later copies."""

    def named(batches):
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                text, *columns = shortest_stretches(b, least_words)
                own = [batch[c].take(pa.array(text + b.first)) for c in ("id", "text_key")]
                yield pa.record_batch([*own, *map(pa.array, columns)], names=["id", "text_key", "name", "first", "last"])

    text = F.col(f"`{text_column}`")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    stretches = texts.where("text is not null").mapInArrow(named, f"id {id_type}, text_key long, name long, first long, last long")
    earliest = F.min(F.struct(F.isnull("id").alias("unnamed"), F.col("id"), F.col("first").alias("at"))).alias("earliest")
    names = stretches.groupBy("name").agg(earliest, F.count("*").alias("copies")).where("copies > 1")
    later = ~F.col("id").eqNullSafe(F.col("earliest.id")) | (F.col("first") > F.col("earliest.at"))
    return stretches.join(names, "name").where(later).select("id", "text_key", "first", "last")


def _marked(docs: DataFrame, id_column: str, text_column: str, least_words: int) -> DataFrame:
    """Rows (row, lines, gone, kept): the document, its lines, how many of them go, and those that stay.

    ``gone`` is NULL for documents that lose none.
    """
    text = F.col(f"`{text_column}`")
    gone = repeated_stretches(docs, id_column, text_column, least_words)
    # Stretches overlap; each adds only the lines below those before it. What lies in between stays.
    above = Window.partitionBy("id", "text_key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    gone = gone.withColumn("next", F.coalesce(F.max("last").over(above) + 1, F.lit(0))).where("last >= next")
    piece = F.struct("next", (F.greatest("first", "next") - F.col("next")).cast("int").alias("stay"), "last")
    gone = gone.groupBy("id", "text_key").agg(
        F.sum(F.col("last") + 1 - F.greatest("first", "next")).alias("gone"), F.array_sort(F.collect_list(piece)).alias("pieces")
    )
    flags = F.transform(
        "pieces",
        lambda p: F.concat(
            F.array_repeat(F.lit(True), p["stay"]),
            F.array_repeat(F.lit(False), (p["last"] + 1 - p["next"] - p["stay"]).cast("int")),
        ),
    )
    # One flag per line up to the last that goes, so that every line is looked at once.
    gone = gone.select("id", "text_key", "gone", F.flatten(flags).alias("stays"))
    whole = docs.select(F.struct("*").alias("row"), F.col(f"`{id_column}`").alias("own_id"), F.xxhash64(text).alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key"))
    marked = whole.join(gone, same, "left").withColumn("lines", F.split(F.col("row")[text_column], "\n"))
    kept = F.filter("lines", lambda _, i: F.coalesce(F.get("stays", i), F.lit(True)))
    return marked.select("row", "lines", "gone", F.when(F.isnull("gone"), F.col("lines")).otherwise(kept).alias("kept"))


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 8) -> DataFrame:
    """What ``without_repeated_lines`` does to each document.

    One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and
    ``kept_sha256`` of the lines left. A NULL text has no lines.
    """
    return _marked(docs, id_column, text_column, least_words).select(
        F.col("row")[id_column].alias("doc_id"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("gone", F.lit(0)).alias("n_removed"),
        F.sha2(F.coalesce(F.array_join("kept", "\n"), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 8) -> DataFrame:
    """The documents without lines that stand in an earlier copy.

    A run of any number of lines with at least ``least_words`` words in all is
    deleted where it also stands in a document with a smaller id or further up
    in the same one. Documents keep their other columns; those with nothing
    but white space left are dropped if they lost lines. A NULL text stays as
    it is; NULL ids come last in order and count as one document, as do rows
    that repeat an id. Texts of any number of lines are searched whole, in time
    proportional to their length. An empty table gives an empty result.
    """
    kept = F.when(F.isnull("gone"), F.col("row")[text_column]).otherwise(F.array_join("kept", "\n"))
    left = _marked(docs, id_column, text_column, least_words).withColumn("kept", kept)
    left = left.where(F.isnull("gone") | F.col("kept").rlike(_WORD))
    return left.select(*(F.col("kept").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
