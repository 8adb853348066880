"""Rule-based quality verdicts: repetition, length, and lines that a host puts on many documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm import textblocks as tb
from classpulse.session import materialize

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes of a character after its first

MEASURES = (
    "doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>"
)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys occur earlier in the array."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that differ between texts."""
    return tb.mix(keys ^ tb.mix(text.astype(np.uint64) + np.uint64(1)))


def measure(block: tb.Block) -> dict[str, pa.Array]:
    """Counts of each text, and its lines by the fingerprint of their words without case and punctuation."""
    found = tb.words(block)
    hashes = tb.word_hashes(block, found)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

    starts = np.arange(max(0, len(hashes) - 2))
    starts = starts[found.text[starts] == found.text[starts + 2]] if len(starts) else starts
    keys = _in_text(tb.Fingerprints(hashes).of(starts, starts + 3), found.text[starts])
    repeated = _seen_before(keys) | _seen_before(keys[::-1])[::-1]

    # Lines: cut at every line feed and at the ends of texts.
    breaks = np.flatnonzero(block.data == 10)
    begin = np.sort(np.concatenate((block.offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((block.offsets[1:], breaks)))
    text_of_line = np.repeat(np.arange(block.size), per_text(block.data == 10, block.offsets) + 1)
    first, last = np.searchsorted(found.start, begin), np.searchsorted(found.start, end)
    worded = last > first
    raw = _in_text(tb.byte_fingerprints(block.data).of(begin, end), text_of_line)[worded]
    plain = tb.plain(block)
    plain_words = tb.words(plain)
    plain_prints = tb.Fingerprints(tb.word_hashes(plain, plain_words))
    a, z = np.searchsorted(plain_words.start, begin), np.searchsorted(plain_words.start, end)
    lines = plain_prints.of(a, z)[worded]
    offsets = np.concatenate(([0], np.cumsum(np.bincount(text_of_line[worded], minlength=block.size)))).astype(np.int32)
    return {
        "n_words": pa.array(np.diff(found.bounds)),
        "word_chars": pa.array(per_text(~_CONTINUES[block.data] & ~tb.SPACE[block.data], block.offsets)),
        "n_symbols": pa.array(per_text(_SYMBOL[block.data], block.offsets)),
        "n_dup_lines": pa.array(np.bincount(text_of_line[worded][_seen_before(raw)], minlength=block.size)),
        "n_repeat_words": pa.array(per_text(tb.covered(starts[repeated], 3, len(hashes)), found.bounds)),
        "lines": pa.ListArray.from_arrays(pa.array(offsets), pa.array(lines.view(np.int64))),
        "line_words": pa.ListArray.from_arrays(pa.array(offsets), pa.array((last - first)[worded].astype(np.int32))),
    }


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    least_words: int = 50,
    most_repeated: float = 0.5,
    line_documents: int = 10,
    least_left: float = 0.3,
) -> DataFrame:
    """Count each document's words, symbols and repetitions, and decide whether to keep it.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated``
    of them in three-word windows found twice or more in the text. Of the others,
    a document is kept if at least ``least_left`` of its words remain once lines
    are removed that stand in over ``line_documents`` documents of its host,
    however many it has. Lines are compared without case and
    punctuation, and documents with the same text count once, so copies do not
    make a text look like a template.

    One row per document. A NULL text has no words; documents with a NULL host
    form a host; a NULL id is kept; an empty table gives an empty result.
    """

    def measures(batches):
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                own = {c: batch[c].slice(b.first, b.size) for c in ("doc_id", "host", "text_key")}
                yield pa.record_batch(own | measure(b))

    text = F.col(f"`{text_column}`")
    host = F.coalesce(F.col(f"`{host_column}`").cast("string"), F.lit(""))
    texts = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), host.alias("host"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    measured = materialize(texts.mapInArrow(measures, MEASURES).withColumn("row", F.monotonically_increasing_id()))

    distinct = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    lines = distinct.select("host", F.explode(F.array_distinct("lines")).alias("line"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > line_documents).drop("n")

    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    # Joined by host and line, so that neither a large host nor its list of lines has to fit in one task.
    own = measured.select("row", "host", F.inline(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))))
    removed = own.join(often, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (
        measured.drop("lines", "line_words").join(removed, "row", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("words_left", left)
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
            (~F.col("base_failed") & (F.col("words_left") >= least_left * F.col("n_words"))).alias("kept"),
            "words_left",
        )
    )
