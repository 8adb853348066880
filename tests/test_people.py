"""Persons, the whole day's run and other jobs that SQL does not state well."""

import datetime as dt

from classpulse.config import RunSettings
from classpulse.operators import people
from classpulse.plans import conversion, daily, items, resources, visitors
from classpulse.plans import people as people_jobs
from classpulse.sources.sinks import publish_period


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected_persons(rows):
    """Union-find over the (account, device) rows."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for user, device in rows:
        device = find(("device", device))
        if user is not None and user.lower() not in ("", "null"):
            a, b = sorted((find(("account", user)), device))
            root[b] = a
    groups = {}
    for member in root:
        groups.setdefault(find(member), []).append(member)
    return sorted((*m, name[1], len(group)) for name, group in groups.items() for m in group)


def test_persons_equal_union_find(spark, sf0001):
    rows = [("9", "x"), ("10", "x"), ("10", "y"), ("NULL", "y"), ("", "z"), (None, "z"), ("w", "w"), ("é", "w"), ("9", "x"), ("x", "q")]
    df = spark.createDataFrame(rows, "active_user string, device_id string")
    assert _rows(people.visitor_identity(df)) == expected_persons(rows)
    assert people.visitor_identity(df.limit(0)).count() == 0
    lifetime = [(r.active_user, r.device_id) for r in visitors.visitor_lifetime(spark, sf0001).collect()]
    assert _rows(people_jobs.visitor_identity(spark, sf0001)) == expected_persons(lifetime)


def test_downloads_from_yesterday_equal_bootstrap(spark, sf0001, tmp_path):
    day = RunSettings()
    before = day.with_day((day.run_date - dt.timedelta(days=1)).isoformat())
    items.merge_item_user_downloads(spark, sf0001, None, before, str(tmp_path))
    previous = f"{tmp_path}/item_user_downloads/snapshot_day={before.day}"
    merged = items.merge_item_user_downloads(spark, sf0001, previous, day, str(tmp_path))
    assert _rows(merged) == _rows(items.item_user_downloads(spark, sf0001)) != []


def test_a_period_loses_its_empty_days_only(spark, tmp_path):
    def table(*days):
        return spark.createDataFrame([(1, dt.date(2026, 9, d)) for d in days], "n int, day date")

    path = f"{tmp_path}/t"
    publish_period(table(1, 2, 3), path, "day", [dt.date(2026, 9, d) for d in (1, 2, 3)])
    left = publish_period(table(2), path, "day", [dt.date(2026, 9, d) for d in (1, 2)])
    assert sorted(r.day.day for r in left.collect()) == [2, 3]


def test_day_run_counts_equal_the_jobs_and_a_rerun_changes_nothing(spark, sf0001, tmp_path):
    first = _rows(daily.warehouse_day_run(spark, sf0001, out_dir=str(tmp_path)))
    counts = dict(first)
    assert len(counts) == len(first) == 17
    jobs = [
        visitors.visitor_lifetime, visitors.new_visitors, items.item_daily, items.item_user_lifetime, resources.resource_usage_daily,
        resources.resource_usage_lifetime, conversion.new_registrations, conversion.registered_total, conversion.purchase_conversion,
    ]
    assert {f.__name__: counts[f.__name__] for f in jobs} == {f.__name__: f(spark, sf0001).count() for f in jobs}
    assert _rows(daily.warehouse_day_run(spark, sf0001, out_dir=str(tmp_path))) == first
