"""Connected components."""

import random

from classpulse.functions import graph


def _roots(links):
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_chains_cycles_and_stars_equal_brute_force(spark):
    draw = random.Random(5)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 120)] + [(7, 7), (61, 61)]
    got = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == _roots(links)


def test_stars_take_no_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df, keep=graph.materialize: stored.append(1) or keep(df))
    links = [(1, 5), (5, 1), (9, 1), (2, 3)]
    got = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(1, 1), (5, 1), (9, 1), (2, 2), (3, 2)}
    assert len(stored) == 1
