"""Answers from stored daily summaries against the rows that the summaries were made from."""

import datetime as dt
import itertools
from collections import defaultdict

from pyspark.sql import functions as F

from classpulse.config import DEFAULTS
from classpulse.operators import summaries as su
from classpulse.plans import items, summaries, visitors
from classpulse.sources.tables import Tables


def test_audience_change_equals_sets_of_devices(spark, sf0001):
    """Few devices are counted without error."""
    seen = defaultdict(set)
    daily = visitors.daily_between(Tables(spark, sf0001), DEFAULTS.history_start, DEFAULTS.history_end)
    for product, day, device in daily.select("product_id", "event_date", "device_id").collect():
        seen[product, day - dt.timedelta(days=day.weekday())].add(device)
    weeks = [dt.date(2026, 8, 31) + dt.timedelta(days=7 * i) for i in range(9)]
    expected = set()
    for product in {p for p, _ in seen}:
        for a, b in itertools.combinations(weeks, 2):
            one, other = seen[product, a], seen[product, b]
            if one or other:
                expected.add((product, a, b, len(one & other), len(other - one), len(one - other)))
    assert {tuple(r) for r in summaries.audience_change(spark, sf0001).collect()} == expected


def test_audience_change_of_many_devices(spark):
    """Made-up devices: 300,000 in the first week, of which a third come back with 100,000 new ones."""
    first = spark.range(300_000).select(F.lit("p").alias("product_id"), F.lit(dt.date(2026, 9, 7)).alias("event_date"), F.col("id").cast("string").alias("device_id"))
    second = spark.range(200_000, 400_000).select(F.lit("p").alias("product_id"), F.lit(dt.date(2026, 9, 15)).alias("event_date"), F.col("id").cast("string").alias("device_id"))
    (row,) = su.audience_change(su.device_sketches(first.union(second)), dt.date(2026, 9, 7), dt.date(2026, 9, 20)).collect()
    for got, right in zip(row[3:], (100_000, 100_000, 200_000)):
        assert abs(got - right) < 0.03 * 400_000


def test_percentiles_have_the_right_ranks(spark, sf0001):
    t = Tables(spark, sf0001)
    values = defaultdict(list)
    for p, day, v in visitors.sessions_between(t, DEFAULTS.history_start, DEFAULTS.history_end).select("product_id", "event_date", "launch_used_time").collect():
        values[p, f"{day:%Y-%m}", "session_seconds"].append(v)
    for p, day, v in items.sessions_between(t, DEFAULTS.history_start, DEFAULTS.history_end, DEFAULTS).select("product_id", "event_date", "dwell_ms").collect():
        if v > 0:
            values[p, f"{day:%Y-%m}", "reading_ms"].append(v)
    rows = {(r.product_id, r.month, r.measure): r for r in summaries.usage_percentiles(spark, sf0001).collect()}
    assert rows.keys() == values.keys()
    for key, group in values.items():
        assert rows[key].n == len(group)
        for q, value in ((0.5, rows[key].median), (0.95, rows[key].p95)):
            assert value in group
            assert sum(v < value for v in group) <= (q + 0.01) * len(group)
            assert sum(v > value for v in group) <= (1 - q + 0.01) * len(group)
