"""Batches added to the stored suffix index against all documents at once."""

import uuid

import pytest

from classpulse.llm import byte_dedup, suffix_index
from classpulse.session import shared_dir

SCHEMA = "doc_id long, text string, key int, head string, low int, id int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], SCHEMA).repartition(3)


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/suffixes-{uuid.uuid4().hex}"


def test_batches_equal_all_at_once(spark, made_up_texts, folder):
    rows = [(i if i % 9 else None, t) for i, t in enumerate(made_up_texts(11, n=90))]
    rows += rows[20:24]
    # Four batches whose sizes make the levels merge; copies lie within and across them.
    batches = [rows[:60], rows[60:70], rows[70:74], rows[74:]]
    kept, seen = {}, []
    for batch in batches:
        result = suffix_index.add_batch(frame(spark, batch), frame(spark, seen), folder, length=64, with_text=True).collect()
        texts = {}
        for r in result:
            texts.setdefault(r.doc_id, set()).add((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)))
        assert sum(r.is_new for r in result) == len(batch)
        for doc, found in texts.items():
            # NULL ids stand for several documents, whose results are compared as a set.
            kept[doc] = found
        seen += batch
        expected = {}
        for r in byte_dedup.deduplicate_bytes(frame(spark, seen), length=64, with_text=True).collect():
            expected.setdefault(r.doc_id, set()).add((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)))
        assert {k: v for k, v in kept.items() if k is not None} == {k: v for k, v in expected.items() if k is not None}
        assert kept.get(None, set()) <= expected[None]
    levels = suffix_index.stored_levels(spark, folder)
    assert levels[-1].last == 3 and len(levels) < 4


def test_unrelated_documents_are_left_alone(spark, folder):
    def text(word):
        return " ".join(f"{word}{i}" for i in range(200))

    first = [(1, text("a")), (2, text("b")), (3, text("c") + text("c"))]
    suffix_index.add_batch(frame(spark, first), frame(spark, []), folder)
    result = suffix_index.add_batch(frame(spark, [(4, "x" + text("b")), (5, None)]), frame(spark, first), folder)
    assert {(r.doc_id, r.is_new, r.n_removed > 0) for r in result.collect()} == {(4, True, True), (2, False, True), (5, True, False)}


def test_stopped_addition_is_run_again(spark, folder, monkeypatch):
    docs = frame(spark, [(1, "some words " * 50), (2, "some words " * 50)])
    with monkeypatch.context() as patch:
        patch.setattr(suffix_index, "_store", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            suffix_index.add_batch(docs, docs.limit(0), folder)
    assert suffix_index.stored_levels(spark, folder) == []
    again = suffix_index.add_batch(docs, docs.limit(0), folder)
    assert [r.n_removed for r in again.collect()] == [550, 550]
    assert suffix_index.add_batch(docs.limit(0), docs, folder).collect() == []
    assert [(x.first, x.last) for x in suffix_index.stored_levels(spark, folder)] == [(0, 0), (1, 1)]
