"""Conversation repair against trying every possible list of edits. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from classpulse.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """(cost, audit, repaired turns) of the best of all lists of edits with at most two insertions in a row."""
    faults, seen = [], set()
    for role, text in turns:
        content = text.strip(" \t\n\v\f\r")
        faults.append(
            "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
        )
        seen.add((role, text))
    gaps = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    found = []
    for edits in itertools.product(*[itertools.product(gaps, ["K", "user", "assistant", "D"]) for _ in turns]):
        for last in gaps:
            cost, audit, result = 0, "", []
            for (role, text), fault, (gap, edit) in zip(turns, faults, edits):
                cost += 2 * len(gap)
                audit += "I" * len(gap)
                result += [(r, "") for r in gap]
                if edit == "D":
                    cost, audit = cost + 3, audit + "D"
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += (fault == "truncated") + (0 if edit == "K" else 2)
                audit += "K" if edit == "K" else "R"
                result.append((role if edit == "K" else edit, text))
            else:
                result += [(r, "") for r in last]
                if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in result)):
                    found.append((cost + 2 * len(last), audit + "I" * len(last), result))
    return min(found)


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(5)
    talks = {
        n: [
            (rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No!", "Well", " \n", "So? ", "Ünd."]))
            for _ in range(rng.randint(1, 3))
        ]
        for n in range(60)
    }
    rows = [(n, t, role, text) for n, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for n, talk in talks.items():
        cost, audit, result = cheapest(talk)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert (got[n].cost, got[n].audit, got[n].repaired_sha256) == (cost, audit, digest), talk


def test_lists_every_edit(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi"), (1, 5, "user", "More?")]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.action, r.fault, r.turn, r.role) for r in got] == [
        ("keep", None, 0, "user"), ("delete", "duplicate", 1, None), ("keep", "truncated", 4, "assistant"),
        ("keep", None, 5, "user"), ("insert", None, None, "assistant"),
    ]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.gaps, report.duplicate, report.truncated, report.illegal, report.cost) == (2, 1, 1, 1, 6)


def test_odd_rows_and_a_long_conversation(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Eh?"), (2, 1, "", "No role."), (2, 1, "", "No role.")]
    rows += [(3, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(30_000)]
    rows += [(4, 0, "user", "long " * 500_000 + "text.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", place string, fault int")
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    assert got[None].blank == 1 and got[None].audit == "DKI"
    assert got[2].duplicate == 1 and got[2].audit in ("DD", "IRD", "RDI")
    assert got[3].cost == 0 and got[3].audit == "K" * 30_000
    assert got[4].audit == "KI"
    assert repair_report(turns.limit(0)).count() == 0
