import random
from collections import defaultdict

from classpulse.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_docs(spark, n=4000):
    """Half of all documents come from one source, and half of those are copies of one text."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        text = None if i % 97 == 0 else "copy " * 20 if i % 4 == 0 else "wörd " * rng.randint(0, 200)
        source = "busy" if i % 2 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((i, text, rng.choice(["de", "en"]), source, len(text) if text else None, "?"))
    return spark.createDataFrame(rows, SCHEMA), {r[0]: len((r[1] or "").encode()) + 16 for r in rows}


def test_shards_hold_equal_bytes_and_whole_tables(spark):
    docs, sizes = made_up_docs(spark)
    rows = shard_documents(docs, shards=11).collect()
    assert {r.doc_id: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(11))
    mean = sum(sizes.values()) / 11
    for members in shards.values():
        assert abs(sum(r["size"] for r in members) - mean) <= 2 * max(sizes.values())
        assert sorted(r.slot for r in members) == list(range(len(members)))


def test_shards_hold_similar_documents(spark):
    docs, _ = made_up_docs(spark)
    placed = shard_documents(docs, shards=16, dimensions=("lang", "source"), keep=("lang",))
    per_shard = placed.groupBy("shard").agg({"lang": "approx_count_distinct"}).collect()
    assert sum(n == 1 for _, n in per_shard) >= 14


def test_target_bytes_and_small_tables(spark):
    docs, sizes = made_up_docs(spark, 40)
    shards = {r.shard for r in shard_documents(docs, target_bytes=sum(sizes.values()) // 3).collect()}
    assert shards <= set(range(4)) and len(shards) >= 3
    few = docs.limit(3).union(docs.limit(1))
    assert sorted(r.slot for r in shard_documents(few, shards=40).collect()) == [0, 0, 0, 0]
    assert shard_documents(docs.limit(0), shards=5).count() == 0
