"""Line, rule, leak, licence, quality and packing jobs on small rows, odd ones included."""

import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from classpulse.llm import decontaminate, license_scan, line_dedup, packing, quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names the jobs also use inside.
SCHEMA = "doc_id long, text string, source string, row string, lines int, gone int, id int, name string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, None, 1, 2, 3, None) for i, t, s in rows], SCHEMA).repartition(3)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_line_runs_equal_brute_force(spark, made_up_texts):
    texts = [(t or "").replace(" a", "\n") if t is not None else None for t in made_up_texts(5, n=50, longest=80)]
    split = [(t or "").split("\n") if t is not None else [] for t in texts]
    seen, gone = {}, [set() for _ in texts]
    for length in range(1, max(map(len, split)) + 1):
        for d, lines in enumerate(split):
            for i in range(len(lines) - length + 1):
                run = tuple(lines[i : i + length])
                if run in seen and sum(len(WORD.findall(x)) for x in run) >= 6:
                    gone[d].update(range(i, i + length))
                seen.setdefault(run, (d, i))
    kept = ["\n".join(x for i, x in enumerate(lines) if i not in g) for lines, g in zip(split, gone)]
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(texts)])
    report = by_id(line_dedup.line_report(docs, least_words=6))
    assert {i: (len(s), len(g)) for i, (s, g) in enumerate(zip(split, gone))} == {i: r[:2] for i, r in report.items()}
    left = line_dedup.without_repeated_lines(docs, least_words=6)
    assert left.columns == docs.columns
    expected = {i: t if not g else k for i, (t, k, g) in enumerate(zip(texts, kept, gone)) if not g or WORD.search(k)}
    assert {i: r[0] for i, r in by_id(left).items()} == expected
    assert any(gone) and line_dedup.line_report(frame(spark, [])).count() == 0


@pytest.mark.parametrize("lengths", [(9, 9, 2, 2), (2, 2, 9, 9), (3, 3, 3), (4, 0, 0, 0, 0, 0, 4), (0, 9, 0)])
def test_whole_repeated_runs_go(spark, lengths):
    run = "\n".join(" ".join(f"w{i}x{j}" for j in range(n)) for i, n in enumerate(lengths))
    rows = [(1, f"a\n{run}\nb", None), (2, f"c\n{run}\nd", None), (3, "w0x0 w0x1\ne", None), (4, "w0x0 w0x1\nf", None)]
    left = by_id(line_dedup.without_repeated_lines(frame(spark, rows)))
    assert [left[i][0] for i in (1, 2, 3, 4)] == [rows[0][1], "c\nd", rows[2][1], rows[3][1]]


def test_lines_of_very_long_texts(spark):
    # Two copies of a long text made up for the test; the second has a line of its own after every tenth.
    lines = [f"line {i} with enough words to count as a run" for i in range(100_000)]
    second = [x for i, line in enumerate(lines) for x in ([line, f"own {i}"] if i % 10 == 9 else [line])]
    left = by_id(line_dedup.without_repeated_lines(frame(spark, [(1, "\n".join(lines), None), (2, "\n".join(second), None)])))
    assert left[1][0] == "\n".join(lines)
    assert left[2][0] == "\n".join(f"own {i}" for i in range(9, 100_000, 10))


def test_rule_counts_equal_brute_force(spark, made_up_texts):
    texts = [t and t.replace("a", "#", 3) for t in made_up_texts(6)] + ["x y z w " * 20, "a b\na b\n\n \n a b\na b\n"]
    expected = {}
    for i, t in enumerate(texts):
        t = t or ""
        words = WORD.findall(t)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k for j, w in enumerate(windows) if w in twice for k in range(j, j + 3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        expected[i] = (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated), failed
        )
    got = by_id(quality_rules.judge_quality(frame(spark, [(i, t, None) for i, t in enumerate(texts)])))
    assert {i: r[:6] for i, r in got.items()} == expected
    assert not any(r[5] and r[6] for r in got.values())


def test_template_lines_deplete_documents(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    rows = [(i, f"{menu}\nonly {i}", "shop") for i in range(30)]
    rows += [(100 + i, f"{menu}!\n" + " ".join(f"w{i}x{j}" for j in range(60)), "shop") for i in range(3)]
    rows += [(200 + i, "copied " + " ".join(map(str, range(70))), "news") for i in range(40)]
    kept = {i: r[6] for i, r in by_id(quality_rules.judge_quality(frame(spark, rows))).items()}
    assert not any(kept[i] for i in range(30))
    assert all(kept[i] for i in kept if i >= 100)


def test_template_lines_count_on_large_hosts(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    rows = [(i, f"{menu}\nonly {i}", "shop") for i in range(11)]
    rows += [(100 + i, " ".join(f"w{i}x{j}" for j in range(60)), "shop") for i in range(400)]
    rows += [(1000 + i, f"{menu}\nonly {i}", "news") for i in range(10)]
    kept = {i: r[6] for i, r in by_id(quality_rules.judge_quality(frame(spark, rows))).items()}
    assert len(kept) == len(rows) and {i for i in kept if not kept[i]} == set(range(11))


def test_leaks_are_found_and_clean_documents_stay(spark, made_up_texts):
    words = [f"w{i}" for i in range(40)]
    changed = words[:20] + ["other"] + words[21:]
    items = [(1, " ".join(words)), (2, "too short"), (3, None), (4, ""), (1, " ".join(words))]
    clean = made_up_texts(7, n=10)
    rows = [(i, t, None) for i, t in enumerate(clean)]
    rows += [(100, "x y " + " ".join(words).upper().replace(" ", ", ") + " z", None), (101, " ".join(changed), None)]
    rows += [(102, " ".join(words[:25] + clean[-1].split()[:30]), None), (100, " ".join(words), None)]
    docs, benchmark = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert [r[:4] for r in found] == [(100, 1, 0, 40), (100, 1, 2, 40)]
    lower = decontaminate.find_leaks(docs, benchmark, threshold=0.7).where("doc_id = 101").first()
    assert lower.similarity == pytest.approx(31 / 41)
    left = decontaminate.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r[0] for r in left.collect()) == [*range(len(clean)), 101, 102]
    none = benchmark.limit(0)
    assert decontaminate.find_leaks(docs, none).count() == 0 and decontaminate.without_leaks(docs, none).count() == len(rows)


def test_leaks_are_found_in_capitals_of_any_alphabet(spark):
    item = " ".join(f"{w}{i}" for i in range(10) for w in ("año", "été", "жизнь"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, [(1, item.upper().replace(" ", "!! "), None), (2, item.replace("é", "e"), None), (3, None, None)])
    assert [r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()] == [1]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [2, 3]


def test_license_notices(spark):
    text = "Permission is granted to use this sub-licence,\nin any organisation."
    known = license_scan.known_notices(spark).union(spark.createDataFrame([("Own", text), ("None", " ")], "a string, b string"))
    rows = [
        (1, "Some text.\nReleased under the MIT Licence\nmore", None),
        (2, "Copyright 2020 Somebody\nPERMISSION is granted to use this sublicense in any organization", None),
        (3, None, None), (4, "", None), (5, "We discuss the MIT License here.", None), (5, "mit license", None),
    ]
    got = sorted(tuple(r) for r in license_scan.scan_licenses(frame(spark, rows), known).collect())
    assert got == [
        (1, ["MIT"], 1, None), (2, ["Own"], 1, "Own"), (3, [], 0, None), (4, [], 0, None), (5, [], 0, None), (5, ["MIT"], 1, "MIT")
    ]


def test_spellings_of_fulfil_match(spark):
    known = spark.createDataFrame([("Own", "You fulfil the terms; fulfilment is free.")], "license string, text string")
    rows = [(1, "You fulfill the terms; fulfillment is free.", None), (2, "You fulfil the terms; fulfilment is free.", None)]
    assert {r.whole_text for r in license_scan.scan_licenses(frame(spark, rows), known).collect()} == {"Own"}


def test_full_license_texts(spark):
    known = license_scan.known_notices(spark)
    texts = {r.license: r.text for r in known.orderBy(F.length("text")).collect()}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= {k for k, t in texts.items() if len(t) > 600}
    rows, expected = [], []
    for i, (name, text) in enumerate(sorted(texts.items())):
        rows += [(2 * i, text, None), (2 * i + 1, f"Some words.\n{text}\nMore words.", None)]
        expected += [(2 * i, [name], 1, name), (2 * i + 1, [name], 1, None)]
    for i, name in enumerate(["MIT", "BSD-3-Clause", "ISC", "Apache-2.0"], 100):
        paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", texts[name])]
        rows += [(i, "\n".join(paragraphs), None), (i + 100, "\n".join(textwrap.fill(p, 50) for p in ["x", *paragraphs]), None)]
        expected += [(i, [name], 1, name), (i + 100, [name], 1, None)]
    rows += [(300, texts["MIT"].replace("free of charge", "for a fee"), None), (301, texts["ISC"].strip() + " But not today.", None)]
    got = {r.doc_id: tuple(r) for r in license_scan.scan_licenses(frame(spark, rows), known).collect()}
    assert [got[r[0]] for r in expected] == expected
    assert got[300][3] is None and got[301][3] is None


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score_quality(docs, labels)
    held = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in held) > 0.95 * len(held) > 50
    assert scored.count() == docs.count() and scored.where("score < 0 or score > 1").count() == 0
    odd = quality_model.score_quality(frame(spark, [(None, None, None), (1, "", None)]), labels.limit(0)).collect()
    assert [(r.held_out, r.score) for r in odd] == [(False, 0.5)] * 2
    kept = quality_model.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == scored.where("predicted = 1").count()


def test_packing_round_trip(spark, made_up_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = made_up_texts(8) + ["It's Ünlike 'this',é.(A1b2)…x", "a <|endoftext|>b, C", "é, ≠x I'LL", "long words " * 900]
    got = packing.pack_documents(frame(spark, [(i, t, None) for i, t in enumerate(texts)]), path, length=500).collect()
    pieces, sequences = {(r.doc_id, r.piece): r for r in got}, {}
    assert len(pieces) == len(got)
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 500)):
            r = pieces.pop((i, piece))
            assert (r.start, r.length, r.ids_crc32) == (at, len(ids[at : at + 500]), zlib.crc32(ids[at : at + 500].tobytes()))
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert not pieces
    for members in sequences.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= 500
    assert len(sequences) <= -(-sum(r.length for r in got) // 500) + 1


def test_local_search_empties_sequences():
    lengths = [6, 3, 6, 3, 5, 1]
    packed = packing.local_search([[0, 1], [2, 3], [4, 5]], lengths, 12)
    assert len(packed) == 2 and sorted(i for s in packed for i in s) == list(range(6))
    assert all(sum(lengths[i] for i in s) <= 12 for s in packed)


def test_pipeline_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, sf0001)
        assert after.columns == docs.columns, name
        assert 0.8 * left.count() < after.count() <= left.count()
        left = after
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in left.select("doc_id").collect()}
