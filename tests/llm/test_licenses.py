"""The licence search against a plain search through all runs of lines."""

import random

from classpulse.llm import license_scan


def plain_search(text, known):
    """Licences, number of outermost runs of lines that are a known text, and what the whole text is."""
    lines = [line.split() for line in text.split("\n") if line.split()]
    runs = [
        (i, j, known[" ".join(sum(lines[i:j], []))])
        for i in range(len(lines))
        for j in range(i + 1, len(lines) + 1)
        if " ".join(sum(lines[i:j], [])) in known
    ]
    outer = [r for r in runs if not any(o[0] <= r[0] and r[1] <= o[1] and o[:2] != r[:2] for o in runs)]
    return sorted({r[2] for r in outer}), len(outer), next((n for i, j, n in runs if (i, j) == (0, len(lines))), None)


def test_equals_plain_search(spark):
    # Texts of few different words, made up for the test, so that known texts overlap, nest and repeat.
    rng = random.Random(5)
    known = {" ".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): f"L{i}" for i in range(40)}
    texts = ["", "\n \n", "a"]
    texts += ["".join(rng.choice("abé") + rng.choice([" ", " ", "\n", "\n\n"]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows = [(i // 2, t, 0, "x", "y") for i, t in enumerate(texts)] + [(None, None, 0, "x", "y"), (None, "a b", 0, "x", "y")]
    rows += rows[2:9]
    docs = spark.createDataFrame(rows, "doc_id int, text string, at int, digest string, license string").repartition(3)
    table = spark.createDataFrame([(n, t) for t, n in known.items()], "license string, text string")
    got = sorted(repr(tuple(r)) for r in license_scan.scan_licenses(docs, table).collect())
    assert got == sorted(repr((r[0], *plain_search(r[1] or "", known))) for r in rows)


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "MIT License\nand\n" * 70_000)], "doc_id long, text string")
    assert [tuple(r) for r in license_scan.scan_licenses(docs, license_scan.known_notices(spark)).collect()] == [(1, ["MIT"], 70_000, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")
    known = license_scan.known_notices(spark)
    assert license_scan.scan_licenses(docs.limit(0), known).collect() == []
    assert [tuple(r) for r in license_scan.scan_licenses(docs, known.limit(0)).collect()] == [(1, [], 0, None)]
