import random
from collections import Counter

from classpulse.llm.spelling import group_spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, times):
    counts = {w: n for w, n in Counter(w for t in texts for w in (t or "").lower().split()).items() if len(w) >= 7 and n >= 2}
    forms, result = {}, {}
    for w, n in counts.items():
        near = sorted((v for v in counts if one_edit_apart(w, v)), key=lambda v: (-counts[v], v))
        forms[w] = near[0] if near and counts[near[0]] >= times * n else None
        result[w] = (n, len(near))
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        result[w] = (forms[w], root, *result[w], counts.get(forms[w]))
    return result


def test_equals_comparing_all_words(spark):
    """Made-up words over few letters, so that edits within runs of equal letters and chains of forms occur."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) ** 1.5 for i in range(250)], k=400)) for _ in range(30)] + [None, "", "Aaaaaaaa " * 900 + "aaaaaaab " * 200 + "aaaaaabb " * 20]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r)[1:] for r in group_spellings(docs, times=2).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    want = expected(texts, 2)
    assert got == want
    assert any(form and form != root for form, root, *_ in want.values())


def test_few_words(spark):
    docs = spark.createDataFrame([("Reading reading-reading readin1g",), ("x" * 3_000_000,)], "text string")
    assert [tuple(r) for r in group_spellings(docs).collect()] == [("reading", None, "reading", 3, 0, None)]
    assert group_spellings(docs.limit(0)).count() == 0
