"""Near-duplicate documents by HyperMinHash.

Every document's set of word shingles is reduced to 128 registers of 16 bits.
Sets that agree in a band of four registers are candidates (at the threshold
similarity of 0.8, two sets miss each other in all 32 bands about five times in
10^8). Their registers give an estimate, corrected for chance collisions; what
could reach the threshold forms clusters, and within those the full sets are
compared. Tasks return spanning links only, never all pairs of a group, and
large groups are cut into blocks that are compared pairwise in separate tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.graph import components
from classpulse.llm import keyexchange as kx
from classpulse.llm import shingles as sh
from classpulse.llm import textblocks as tb
from classpulse.session import materialize

#: Members of a group that one task compares with each other or with as many others.
BLOCK = 1000
#: Standard deviations by which an estimate may fall short of the threshold.
SLACK = 5.0
SIGNATURES = "doc_id long, text_key long, n_shingles long, set_id binary, registers binary"
LINKS = "a binary, b binary"


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """One row per document: size, digest and registers of its shingle set."""

    def sign(batches):
        for batch in batches:
            texts = pa.chunked_array([batch["text"]])
            for b in tb.numbered_blocks(texts):
                sets = sh.shingle_sets(b, shingle)
                registers = sh.registers(sets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["id"].slice(b.first, b.size),
                        "text_key": batch["text_key"].slice(b.first, b.size),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                    }
                )

    return _keyed(docs, id_column, text_column).mapInArrow(sign, SIGNATURES)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(f"`{text_column}`")
    return docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _in_blocks(members: DataFrame, group: list[str], payload_bytes: int) -> DataFrame:
    """Deal the members of each group to the tasks that compare them, as rows with a ``task`` number.

    A group of more than ``BLOCK`` members is cut into blocks; every pair of
    blocks meets in one task. Tasks are gathered in bins of about ``CHUNK_BYTES``.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("members"))
    sizes = sizes.where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = sizes.agg(F.sum(F.col("members") * blocks)).first()[0] or 0
    bins = max(1, math.ceil(rows * payload_bytes / kx.CHUNK_BYTES))
    return (
        members.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("own", F.expr("pmod(xxhash64(set_id), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("task", F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("bin", F.expr(f"pmod(task, {bins})"))
        .drop("members", "blocks", "own", "other", *group)
    )


def _spanning_links(tasks: DataFrame, compare: Callable) -> DataFrame:
    """Links between members of a task that ``compare`` accepts, without those that others imply."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("task").combine_chunks()
        task = table["task"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
        a, b = [], []
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - start > 1:
                for i, j in compare(table.slice(start, end - start)):
                    a.append(start + i)
                    b.append(start + j)
        ids = table["set_id"]
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    return tasks.groupBy("bin").applyInArrow(link, LINKS)


class _Joined:
    """Which members of a group are linked already."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, i: int, j: int) -> None:
        self.label[self.label == self.label[j]] = self.label[i]


def _similar_registers(threshold: float) -> Callable:
    def compare(group: pa.Table):
        registers = kx.joined(group["registers"], np.uint16).reshape(len(group), -1)
        linked = _Joined(len(group))
        for i in range(len(group) - 1):
            rest = i + 1 + np.flatnonzero(linked.label[i + 1 :] != linked.label[i])
            for j in rest[_could_reach(registers[i], registers[rest], threshold)].tolist():
                if linked.label[i] != linked.label[j]:
                    linked.join(i, j)
                    yield i, j

    return compare


def _could_reach(one: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    used = np.maximum(((others != sh.EMPTY) | (one != sh.EMPTY)).sum(axis=1), 1)
    slack = SLACK * np.sqrt(threshold * (1 - threshold) / used)
    return sh.estimated_similarity(one, others) >= threshold - slack


def _similar_sets(percent: int) -> Callable:
    def compare(group: pa.Table):
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        registers = sh.registers(sets)
        sizes = np.array([len(s) for s in sets])
        linked = _Joined(len(group))
        for i in range(len(group) - 1):
            rest = i + 1 + np.flatnonzero(linked.label[i + 1 :] != linked.label[i])
            rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])]
            for j in rest[_could_reach(registers[i], registers[rest], percent / 100)].tolist():
                if linked.label[i] != linked.label[j]:
                    both = int(kx.among(sets[j], sets[i]).sum())
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        linked.join(i, j)
                        yield i, j

    return compare


def _candidate_members(sets: DataFrame, count: int) -> DataFrame:
    """Rows (band_key, set_id, registers) for every band that a set shares with another; ``count`` bounds the sets."""
    bands_each = sh.BUCKETS // 4
    # Sets that share all their bands come out once for each, so chunks are sized by that.
    chunks = math.ceil(count * bands_each * 300 / (3 * kx.CHUNK_BYTES)) or 1
    buckets = math.ceil(count * bands_each * 8 / kx.CHUNK_BYTES) or 1

    def bands(table: pa.Table) -> np.ndarray:
        lanes = kx.joined(table["registers"]).reshape(len(table), -1)
        keys = tb.mix(lanes + np.arange(lanes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys[lanes == np.uint64(2**64 - 1)] = 0  # a band of empty registers says nothing
        return keys

    def ask(table: pa.Table) -> pa.Table:
        keys = bands(table).reshape(-1)
        return kx.key_rows(table["chunk"][0].as_py(), keys[keys != 0], buckets)

    def members(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = bands(table) if len(table) else np.zeros((0, 1), np.uint64)
        row, band = np.nonzero(kx.among(keys.reshape(-1), np.sort(kx.joined(answers["keys"]))).reshape(keys.shape))
        picked = table.select(["set_id", "registers"]).take(pa.array(row))
        return picked.append_column("band_key", pa.array(keys[row, band].view(np.int64)))

    chunked = sets.select(F.expr(f"pmod(xxhash64(set_id), {chunks})").alias("chunk"), "set_id", "registers")
    answers = kx.repeated_keys(chunked.groupBy("chunk").applyInArrow(ask, kx.KEYS))
    return kx.with_answers(chunked, answers, members, "set_id binary, registers binary, band_key long")


def _full_sets(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """Shingle sets of the wanted documents (doc_id, text_key, set_id, cluster)."""

    def build(batches):
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                yield pa.record_batch(
                    {
                        "set_id": batch["set_id"].slice(b.first, b.size),
                        "cluster": batch["cluster"].slice(b.first, b.size),
                        "shingles": pa.array([s.tobytes() for s in sh.shingle_sets(b, shingle)], pa.binary()),
                    }
                )

    texts = _keyed(docs, id_column, text_column)
    same = texts["id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    found = texts.join(wanted, same).select("set_id", "cluster", "text")
    return found.mapInArrow(build, "set_id binary, cluster binary, shingles binary").dropDuplicates(["set_id"])


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Signatures of all documents, and for every set the document that stands for its component.

    The second has rows (set_id, best), where best holds the smallest ``doc_id`` and its ``text_key``.
    """
    signed = materialize(signatures(docs, id_column, text_column, shingle))
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("at"), F.first("registers").alias("registers")
    )
    members = materialize(_candidate_members(sets.select("set_id", "registers"), signed.count()))
    close = _spanning_links(_in_blocks(members, ["band_key"], 300), _similar_registers(percent / 100))
    clusters = materialize(components(close))
    wanted = clusters.withColumnRenamed("node", "set_id").withColumnRenamed("root", "cluster").join(sets, "set_id")
    wanted = wanted.select("set_id", "cluster", "at.doc_id", "at.text_key")
    full = materialize(_full_sets(docs, wanted, id_column, text_column, shingle))
    set_bytes = int(full.agg(F.avg(F.octet_length("shingles"))).first()[0] or 0) + 50
    links = _spanning_links(_in_blocks(full, ["cluster"], set_bytes), _similar_sets(percent))
    roots = materialize(components(links)).withColumnRenamed("node", "set_id")
    smallest = sets.join(roots, "set_id").groupBy("root").agg(F.min("at").alias("best"))
    linked = roots.join(smallest, "root").select("set_id", "best")
    alone = sets.join(roots, "set_id", "left_anti").select("set_id", F.col("at").alias("best"))
    return signed, linked.unionByName(alone)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id it reaches over links, its own included) and ``kept``, true for
    the document that gives the component its id. A-Z count as a-z. Documents
    with fewer words than a shingle have their whole sequence as their one
    shingle; NULL, empty and blank texts have none and are linked with nothing.
    A NULL id is smallest only where a component has no other; rows that repeat
    an id are judged each by its own text. An empty table gives an empty result.
    """
    signed, best = _grouped(docs, id_column, text_column, shingle, percent)
    component = F.when(F.col("n_shingles") > 0, F.col("best.doc_id")).otherwise(F.col("doc_id"))
    return signed.join(best, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One document of each group of ``near_duplicates``, that with the smallest id, with all its columns.

    Texts without words stay. Rows that repeat both id and text count as one document.
    """
    signed, best = _grouped(docs, id_column, text_column, shingle, percent)
    kept = best.select("best.doc_id", "best.text_key").unionByName(signed.where("n_shingles = 0").select("doc_id", "text_key"))
    kept = kept.distinct()
    rows = docs.select(
        F.col(f"`{id_column}`").alias("own_id"), F.xxhash64(F.col(f"`{text_column}`")).alias("own_key"), F.struct("*").alias("row")
    )
    same = rows["own_id"].eqNullSafe(kept["doc_id"]) & (rows["own_key"] == kept["text_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_key"]).select("row.*")
