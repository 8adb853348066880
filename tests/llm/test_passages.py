"""Passage and byte-string removal against brute force."""

import hashlib
import re
from collections import Counter

from classpulse.llm import byte_dedup, keyexchange, passage_dedup

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, extra string, chunk string"


def frame(spark, texts):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def without_repeated(sequences, length):
    seen = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        yield gone


def test_cover_holds_every_difference():
    p = passage_dedup.PERIOD
    assert {(a - b) % p for a in passage_dedup.COVER for b in passage_dedup.COVER} == set(range(p))


def test_passages_equal_brute_force(spark, made_up_texts, monkeypatch):
    for seed, chunk_bytes in ((1, 5000), (2, 1 << 30)):
        monkeypatch.setattr(keyexchange.chunk_count, "__defaults__", ("text", chunk_bytes))
        texts = made_up_texts(seed)
        words = [WORD.findall((t or "").encode()) for t in texts]
        expected = {}
        for i, (w, gone) in enumerate(zip(words, without_repeated(words, 35))):
            kept = b" ".join(x for x, g in zip(w, gone) if not g)
            expected[i] = (len(w), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
        got = passage_dedup.deduplicate_passages(frame(spark, texts), with_text=True).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(texts)
        assert any(e[1] for e in expected.values()) and any(0 < e[1] < e[0] for e in expected.values())


def test_byte_strings_equal_brute_force(spark, made_up_texts, monkeypatch):
    for seed, chunk_bytes in ((3, 9000), (4, 1 << 30)):
        monkeypatch.setattr(keyexchange.chunk_count, "__defaults__", ("text", chunk_bytes))
        texts = made_up_texts(seed, n=40)
        data = [(t or "").encode() for t in texts]
        expected = {}
        for i, (s, gone) in enumerate(zip(data, without_repeated(data, 100))):
            kept = bytes(x for x, g in zip(s, gone) if not g)
            spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
            expected[i] = (len(s), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        got = byte_dedup.deduplicate_bytes(frame(spark, texts), length=100).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(texts)
        assert any(e[2] > 1 for e in expected.values())


def test_empty_table_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b", None, None), (None, None, None, None), (1, "c", None, None)], SCHEMA)
    for run in (passage_dedup.deduplicate_passages, byte_dedup.deduplicate_bytes):
        assert run(none).collect() == []
        assert sorted((r[0] or 0, r[1], r[2]) for r in run(odd).collect())[0] == (0, 0, 0)
