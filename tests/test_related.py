"""Related items against comparing every pair, on made-up readers."""

import math
import random
from collections import defaultdict

from classpulse.operators import related


def expected(reads, top=10):
    readers = defaultdict(set)
    for item, reader in reads:
        if item is not None and reader is not None:
            readers[item].add(reader)
    rows = set()
    for a in readers:
        scored = []
        for b in readers:
            common = len(readers[a] & readers[b])
            if a != b and common:
                score = math.floor(common / math.sqrt(len(readers[a]) * len(readers[b])) * 1e6 + 0.5) / 1e6
                scored.append((-score, b, common))
        rows |= {(a, rank + 1, b, common, -score) for rank, (score, b, common) in enumerate(sorted(scored)[:top])}
    return rows


def test_equals_comparing_every_pair(spark, monkeypatch):
    """Among the readers is one of the whole catalogue; many items have no other reader, and groups are small."""
    monkeypatch.setattr(related, "GROUP_READERS", 300)
    monkeypatch.setattr(related, "ROW_READERS", 20)
    rng = random.Random(1)
    reads = [(f"i{i:03}", "everything") for i in range(200)] + [(None, "r1"), ("alone", "r-alone"), ("x", None)]
    for r in range(400):
        reads += [(f"i{int(rng.paretovariate(0.7)) % 140:03}", f"r{r}") for _ in range(rng.randint(1, 12))]
    reads += reads[:50]
    got = related.related_items(spark.createDataFrame(reads, "item_id string, reader string")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(reads)


def test_no_reads(spark):
    assert related.related_items(spark.createDataFrame([], "item_id string, reader string")).count() == 0
