"""Find fingerprints that stand in more than one place of a corpus.

The corpus is dealt into chunks of bounded size. Each chunk sends every
fingerprint it asks about at most twice, however often it holds it, so a
passage that stands in a third of all documents costs one entry per chunk.
Fingerprints travel as sorted arrays, one row per chunk and bucket; a bucket is
a range of fingerprints and is matched in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 12 << 20
KEYS = "chunk long, bucket long, keys binary"
ANSWERS = "chunk long, keys binary"


def chunk_count(docs: DataFrame, column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks needed for about ``chunk_bytes`` of text each."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0]
    return max(1, math.ceil((total or 0) / chunk_bytes))


def in_chunks(docs: DataFrame, id_column: str, text_column: str, chunks: int) -> DataFrame:
    """Rows (chunk, id, text), dealt evenly by a hash of both."""
    return docs.select(
        F.expr(f"pmod(xxhash64(`{id_column}`, `{text_column}`), {chunks})").alias("chunk"),
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{text_column}`").alias("text"),
    )


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys; those that occur more than twice are kept twice."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), dtype=bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def bucket_slices(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Buckets that sorted ``keys`` fall into, and the slice of each."""
    number = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(number)) + 1
    edges = [0, *cuts.tolist(), len(keys)] if len(keys) else []
    return [(int(number[a]), slice(a, b)) for a, b in zip(edges, edges[1:])]


def key_rows(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    keys = at_most_twice(keys)
    cut = bucket_slices(keys, buckets)
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(cut), pa.int64()),
            "bucket": pa.array([b for b, _ in cut], pa.int64()),
            "keys": pa.array([keys[s].tobytes() for _, s in cut], pa.binary()),
        }
    )


def joined(column: pa.ChunkedArray, dtype=np.uint64) -> np.ndarray:
    """One array of all the arrays in a binary column."""
    parts = [np.frombuffer(x.as_buffer(), dtype=dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are in sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(keys, values)
    at[at == len(keys)] = 0
    return keys[at] == values


def _match(table: pa.Table) -> pa.Table:
    every = np.sort(joined(table["keys"]))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    chunks, answers = [], []
    for chunk, blob in zip(table["chunk"].to_pylist(), table["keys"]):
        keys = np.unique(np.frombuffer(blob.as_buffer(), dtype=np.uint64))
        keys = keys[among(keys, repeated)]
        if len(keys):
            chunks.append(chunk)
            answers.append(keys.tobytes())
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "keys": pa.array(answers, pa.binary())})


def repeated_keys(asked: DataFrame) -> DataFrame:
    """Rows (chunk, keys): the asked keys of each chunk that occur at least twice in the corpus."""
    return asked.groupBy("bucket").applyInArrow(_match, ANSWERS)


def with_answers(chunks: DataFrame, answers: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(texts, answers)`` on each chunk together with the answers sent to it."""
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)
