"""Score documents for quality with an additive model over features of their whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm import additive_model
from classpulse.llm import keyexchange as kx
from classpulse.llm import textblocks as tb

#: Labelled rows that the model is fitted to at most, taken by a hash of their id.
TRAINING_ROWS = 20_000
#: Of four parts of the ids, the one never learned from.
HELD_OUT = 2

_ALPHABET = np.zeros((6, 256), dtype=np.int64)
_ALPHABET[0, 65:91] = 1  # upper case
_ALPHABET[1, 97:123] = 1  # lower case
_ALPHABET[2, 48:58] = 1  # digits
_ALPHABET[3, [ord(c) for c in "#*$%&|<>{}[]_=+~^@\\/"]] = 1  # symbols
_ALPHABET[4, [ord(c) for c in ".,;:!?'\"()-"]] = 1  # punctuation
_ALPHABET[5, ord("!")] = 1


def text_features(block: tb.Block) -> np.ndarray:
    """One row of features per text: sizes, shares of kinds of characters, and repetition."""
    found = tb.words(block)
    hashes = tb.word_hashes(block, found, lower=True)
    n_words, n_bytes = np.diff(found.bounds), np.diff(block.offsets)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

    kinds = [per_text(kind[block.data], block.offsets) for kind in _ALPHABET]
    prints = tb.Fingerprints(hashes)
    distinct = []
    for length in (1, 3):
        starts = np.arange(max(0, len(hashes) - length + 1))
        text = found.text[starts]
        keys = tb.mix(prints.of(starts, starts + length) ^ tb.mix(text.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys)
        new = np.ones(len(keys), dtype=bool)
        new[1:] = np.diff(keys[order]) != 0
        distinct.append(np.bincount(text[order[new]], minlength=block.size))
    same_as_last = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (found.text[1:] == found.text[:-1])))[: len(hashes)]
    lines = per_text(block.data == 10, block.offsets) + 1
    lengths = found.end - found.start
    letters = np.maximum(kinds[0] + kinds[1], 1)
    some_words, some_bytes = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    return np.stack(
        [
            np.log1p(n_words),
            per_text(lengths, found.bounds) / some_words,
            np.sqrt(per_text(lengths**2, found.bounds) / some_words),
            kinds[0] / letters,
            *(k / some_bytes for k in kinds[2:]),
            distinct[0] / some_words,
            distinct[1] / some_words,
            per_text(same_as_last, found.bounds) / some_words,
            n_words / lines,
        ],
        axis=1,
    )


def _measured(texts: pa.Array) -> np.ndarray:
    rows = [text_features(b) for b in tb.blocks(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, _WIDTH))


#: Features of a text.
_WIDTH = text_features(tb.Block(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]


def is_held_out(id_column: str) -> Column:
    """Whether labels of this id are never learned from: crc32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string")) % 4 == HELD_OUT, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = TRAINING_ROWS
) -> additive_model.AdditiveModel:
    """Learn ``labels`` (doc_id, quality 0 or 1) from the whole texts of at most ``training_rows`` labelled documents.

    They are chosen by a hash of the id. Without any the model scores 0.5.
    """
    known = labels.where("quality in (0, 1)").where(~is_held_out("doc_id"))
    known = known.select(F.col("doc_id").alias("label_id"), "quality").distinct()
    known = known.orderBy(F.xxhash64("label_id"), "label_id", "quality").limit(training_rows)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def measure(batches):
        for batch in batches:
            rows = [r.tobytes() for r in _measured(batch["text"])]
            yield pa.record_batch([batch["id"], batch["quality"], pa.array(rows, pa.binary())], names=["id", "quality", "features"])

    # The limit bounds what is broadcast.
    labelled = texts.join(F.broadcast(known), F.col("id") == F.col("label_id")).select("id", "text", F.col("quality").cast("int"))
    rows = labelled.mapInArrow(measure, "id long, quality int, features binary").limit(2 * training_rows).toArrow()
    rows = rows.sort_by([("id", "ascending"), ("quality", "ascending"), ("features", "ascending")])
    features = kx.joined(rows["features"], np.float64).reshape(-1, _WIDTH)
    return additive_model.fit(features, rows["quality"].to_numpy().astype(float))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.7,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Score every document by what ``labels`` say of others (see ``fit_quality``).

    Returns one row per document: ``doc_id``, ``held_out`` (see
    ``is_held_out``), ``score`` from 0 to 1 and ``predicted``, 1 from
    ``threshold`` on. NULL, empty and blank texts are scored as texts without
    words; a NULL id is scored and not held out; labels other than 0 and 1 are
    ignored. An empty table gives an empty result.
    """
    model = fit_quality(docs, labels, id_column, text_column, training_rows)

    def score(batches):
        for batch in batches:
            scores = model.score(_measured(batch["text"]))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": pa.array(scores), "predicted": predicted}
            )

    texts = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), is_held_out(id_column).alias("held_out"), F.col(f"`{text_column}`").alias("text")
    )
    return texts.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.7
) -> DataFrame:
    """The documents that ``score_quality`` predicts to be good, with all their columns."""
    model = fit_quality(docs, labels, id_column, text_column)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(_measured(batch[text_column])) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
