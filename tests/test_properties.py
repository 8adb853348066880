"""Operators against brute-force Python versions on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from classpulse.functions.frames import top_row_per_key
from classpulse.operators import events as ev
from classpulse.operators import items as it
from classpulse.operators import sessions as ss

BASE = 1_792_022_400_000
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Times around 15-minute edges and exact 900 s gaps, so both rules meet their boundaries.
times = st.lists(
    st.one_of(st.integers(0, 4 * 3_600_000), st.sampled_from([899_999, 900_000, 900_001, 1_800_000, 1_800_001])),
    min_size=1, max_size=40,
)


def brute_launch(ts):
    ts = sorted(set(ts))
    gaps = [b - a for a, b in zip(ts, ts[1:])]
    return 1 + sum(g > 900_000 for g in gaps), (sum(g for g in gaps if g <= 900_000) + 500) // 1000


@SETTINGS
@given(st.lists(times, min_size=1, max_size=3))
def test_launch_metrics_brute_force(spark, sessions):
    rows = [Row(product_id="p", company="c", device_id="d", group_id=f"s{i}", start_time=BASE + t)
            for i, ts in enumerate(sessions) for t in ts]
    got = {r.group_id: (r.launch_count, r.launch_used_time) for r in ss.launch_metrics(spark.createDataFrame(rows)).collect()}
    assert got == {f"s{i}": brute_launch(ts) for i, ts in enumerate(sessions)}


def brute_pairs(events):
    seq = sorted(events, key=lambda e: (e[0], 0 if e[1] else 1))
    dwell = pairs = 0
    for (t, o), nxt in zip(seq, seq[1:] + [None]):
        if o and nxt is not None and not nxt[1]:
            dwell += nxt[0] - t
            pairs += 1
    return dwell, pairs, sum(1 for _, o in events if o)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3 * 3_600_000), st.booleans()), min_size=1, max_size=40))
def test_pair_dwell_brute_force(spark, events):
    df = spark.createDataFrame(
        [Row(k="x", start_time=BASE + t, _open=o) for t, o in events], "k string, start_time long, _open boolean"
    )
    r = it.pair_dwell(df, ["k"]).collect()[0]
    assert (r.dwell_ms, r.pairs, r.opens, r.events) == (*brute_pairs(events), len(events))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5), st.sampled_from(["20260101", "20260102"]),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))), min_size=1, max_size=25))
def test_newest_row_per_key_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v long, put_date string, payload string")
    got = {r.k: (r.v, r.put_date) for r in top_row_per_key(df, ["k"], [F.col("v"), F.col("put_date")]).collect()}
    expected = {}
    for k, v, p, _ in rows:
        if k not in expected or (v, p) > expected[k]:
            expected[k] = (v, p)
    assert got == expected


def test_sample_threshold_does_not_change_the_sample(spark):
    hour = 3_600_000
    sizes = [500, 37, 3, 1, 120]
    rows = [
        {"id": f"h{h}-{i}", "start_time": BASE + h * hour + i, "put_date": "20261015"}
        for h, n in enumerate(sizes) for i in range(n)
    ]
    from tests.test_cases import raw_events

    df = raw_events(spark, rows)
    loose = ev.sample_by_hour(df, target=60).select("hour", "id").collect()
    tight = ev.sample_by_hour(df, target=60, slack_sd=0.0, slack_rows=0).select("hour", "id").collect()
    assert sorted(loose) == sorted(tight)
    total = sum(sizes)
    counts = {}
    for r in loose:
        counts[r.hour] = counts.get(r.hour, 0) + 1
    quotas = sorted(min(n, max(1, round(60 * n / total))) for n in sizes)
    assert sorted(counts.values()) == quotas
