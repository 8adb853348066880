"""Near-duplicate groups against brute force over all pairs."""

import random
import re

from classpulse.llm import near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_components(rows, k, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {(d, len(s), rows[find(i)][0]) for i, ((d, _), s) in enumerate(zip(rows, sets))}


def made_up_copies(seed, n=120):
    """Chains of texts that differ in a few words, made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(3))
    texts = [None, "", " \t", "one", "One", "one two", "ONE two", "one two three four", "one two three four five"]
    while len(texts) < n:
        base = rng.choice(texts[5:]).split(" ") if rng.random() < 0.7 and len(texts) > 20 else [word() for _ in range(rng.choice([5, 8, 30, 200]))]
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            base[rng.randrange(len(base))] = word()
        texts.append(" ".join(base))
    return list(enumerate(texts))


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    for seed in (1, 2):
        rows = made_up_copies(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        got = near_dedup.near_duplicates(docs, shingle=4).collect()
        assert {tuple(r)[:3] for r in got} == expected_components(rows, 4, 80)
        assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)
        assert len({r.component_id for r in got}) < len(rows) - 10


def test_empty_table_and_odd_rows(spark):
    schema = "doc_id long, text string, set_id int, id string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c", 1, None), (3, "a b c", 1, None), (3, "a b c", 1, None), (3, "x", 1, None), (5, None, 1, "")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, 3, False), (3, 3, True), (3, 3, True), (3, 3, True), (5, 5, True)
    ]
