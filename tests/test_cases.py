"""Hand-worked cases for the rules the jobs define.

All rows here are made up for the tests.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F

from classpulse.config import iso_week_label, school_year_start
from classpulse.functions.frames import current_state, latest
from classpulse.operators import conversion as cv
from classpulse.operators import entities as en
from classpulse.operators import events as ev
from classpulse.operators import items as it
from classpulse.operators import resources as rs
from classpulse.operators import sales as sa
from classpulse.operators import sessions as ss
from classpulse.operators import web as wb
from classpulse.sources.tables import EVENT_LOG_SCHEMA

BASE_MS = 1_792_022_400_000  # 2026-10-15 00:00 UTC


def raw_events(spark, rows):
    names = EVENT_LOG_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, EVENT_LOG_SCHEMA)


def test_launch_rule(spark):
    times = [0, 900, 1801, 1811]
    df = spark.createDataFrame(
        [Row(product_id="p", company="c", device_id="d", group_id="s", start_time=BASE_MS + t * 1000) for t in times]
    )
    out = ss.launch_metrics(df).collect()
    assert [(r.launch_count, r.launch_used_time) for r in out] == [(2, 910)]


def test_launch_rule_single_event_and_exact_gap(spark):
    df = spark.createDataFrame(
        [
            Row(product_id="p", company="c", device_id="a", group_id="s", start_time=BASE_MS),
            Row(product_id="p", company="c", device_id="b", group_id="s", start_time=BASE_MS),
            Row(product_id="p", company="c", device_id="b", group_id="s", start_time=BASE_MS + 900_000),
            Row(product_id="p", company="c", device_id="b", group_id="s", start_time=BASE_MS + 900_000),
        ]
    )
    out = {r.device_id: (r.launch_count, r.launch_used_time) for r in ss.launch_metrics(df).collect()}
    assert out == {"a": (1, 0), "b": (1, 900)}


def test_launch_rule_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    times = sorted({rnd.randrange(0, 86_400_000) for _ in range(300)} | {5_000_000 + i * 900_000 for i in range(5)})
    df = spark.createDataFrame(
        [Row(product_id="p", company="c", device_id="d", group_id="s", start_time=BASE_MS + t) for t in times]
    )
    gaps = [b - a for a, b in zip(times, times[1:])]
    launches = 1 + sum(g > 900_000 for g in gaps)
    used = (sum(g for g in gaps if g <= 900_000) + 500) // 1000
    r = ss.launch_metrics(df).collect()[0]
    assert (r.launch_count, r.launch_used_time) == (launches, used)


def test_dwell_pairs(spark):
    seq = [(0, "bo1001"), (10, "bo1002"), (20, "bo1001"), (30, "bo1001"), (50, "bo1002"), (60, "bo1002")]
    df = spark.createDataFrame(
        [Row(group_id="s", device_id="d", item_id="i", action_title=a, start_time=BASE_MS + t * 1000) for t, a in seq]
    )
    r = it.dwell_time(df).collect()[0]
    assert (r.family, r.dwell_ms, r.pairs, r.opens, r.mean_ms) == ("bo1001", 30_000, 2, 3, 15_000.0)


def test_dwell_pairs_across_time_buckets(spark):
    # An open just before a 15-minute bucket edge and its close just after it.
    edge = (BASE_MS // 900_000 + 1) * 900_000
    seq = [(edge - 1000, "lv2001"), (edge + 1000, "lv2002"), (edge + 2000, "lv2002")]
    df = spark.createDataFrame(
        [Row(group_id="s", device_id="d", item_id="i", action_title=a, start_time=t) for t, a in seq]
    )
    r = it.dwell_time(df).collect()[0]
    assert (r.dwell_ms, r.pairs, r.opens) == (2000, 1, 1)


def test_resolve_device(spark):
    df = raw_events(spark, [
        {"id": "1", "os": "Windows 10", "hardware": "a,b,c,d,e,f,g", "log_version": "2", "group_id": "s1"},
        {"id": "2", "os": "os:Android 9", "hardware": "", "log_version": "2", "group_id": "s2"},
        {"id": "3", "os": "Android 9,DeviceId(IMEI):123", "hardware": "x", "log_version": "1", "group_id": "s3"},
        {"id": "4", "os": "iPhone OS", "hardware": "x", "log_version": "1", "group_id": "1234567890123"},
        {"id": "5", "os": "os:A,deviceId:first,deviceId:last", "hardware": "", "log_version": "3", "group_id": "s5"},
    ])
    out = {r.id: (r.device_id, r.os_clean) for r in ev.resolve_device(df).collect()}
    assert out["1"] == ("g", "Windows 10")
    assert out["2"] == ("s2", "os:Android 9")
    assert out["3"] == ("123", None)
    assert out["4"] == ("", None)
    assert out["5"][0] == "last"


def test_geolocate_bounds(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167772170, "C", "P", "Ci", "Di")], "start_ip long, end_ip long, country string, province string, city string, district string"
    )
    df = spark.createDataFrame(
        [("a", "[10.0.0.0]"), ("b", "[10.0.0.10, 1.1.1.1]"), ("c", "[10.0.0.11]"), ("d", "[unknown, 10.0.0.1]"), ("e", None), ("f", "[10.0.0.300]")],
        "id string, remote_addr string",
    )
    out = {r.id: r.country for r in ev.geolocate(df, ranges).collect()}
    assert out == {"a": "C", "b": "C", "c": None, "d": None, "e": None, "f": None}


def test_geolocate_plan_has_no_nested_loop(spark):
    ranges = spark.createDataFrame([(0, 10, "C", "P", "Ci", "Di")], "start_ip long, end_ip long, country string, province string, city string, district string")
    df = spark.createDataFrame([("a", "[0.0.0.1]")], "id string, remote_addr string")
    plan = ev.geolocate(df, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_resolve_items(spark):
    aliases = spark.createDataFrame([("tbid", "tb42", "42")], "kind string, raw string, canonical string")
    items = spark.createDataFrame(
        [("42", "n", "10", "21", "01", "v", "2024", "i", "p", "110", "1", "1", "20260101")],
        "id string, name string, stage string, grade string, subject string, volume string, year string, isbn string, publisher string, s_state string, row_timestamp string, row_status string, put_date string",
    )
    df = spark.createDataFrame(
        [("1", "[Id:{42},page:3]"), ("2", "open,42"), ("3", "{1234567890123}"), ("4", "42"), ("5", "tb42")], "id string, passive_obj string"
    )
    out = {r.id: (r.raw_item, r.item_id, r.stage) for r in ev.resolve_items(df, aliases, items).collect()}
    assert out == {
        "1": ("42", "42", "10"), "2": ("42", "42", "10"), "3": ("1234567890123", "1234567890123", None),
        "4": ("42", "42", "10"), "5": ("tb42", "42", "10"),
    }


def test_browser_label(spark):
    df = spark.createDataFrame(
        [("p", "c", dt.date(2026, 10, 15), "b-type:Chrome 70.0.1_64"), ("p", "c", dt.date(2026, 10, 15), "b-type:Safari 17.1")],
        "product_id string, company string, event_date date, soft string",
    )
    out = sorted(r.browser for r in wb.browser_counts(df).collect())
    assert out == ["Chrome 70_64", "Safari 17.1"]


def test_current_state_delete_hides_older(spark):
    df = spark.createDataFrame(
        [("a", "v1", "1", "1", "20260101"), ("a", "v2", "2", "3", "20260102"), ("b", "v1", "1", "1", "20260101"), ("b", "v2", "2", "2", "20260102")],
        "id string, name string, row_timestamp string, row_status string, put_date string",
    )
    out = [(r.id, r.name) for r in current_state(df, ["id"]).collect()]
    assert out == [("b", "v2")]


def test_version_is_numeric(spark):
    df = spark.createDataFrame(
        [("a", "old", "999", "1", "20260101"), ("a", "new", "1000", "1", "20260101")],
        "id string, name string, row_timestamp string, row_status string, put_date string",
    )
    assert current_state(df, ["id"]).collect()[0].name == "new"


def test_latest_skips_null(spark):
    df = spark.createDataFrame([("k", 1, "a-b"), ("k", 2, None)], "k string, t int, v string")
    assert df.groupBy("k").agg(latest("t", "v").alias("v")).collect()[0].v == "a-b"


def test_assign_event_date_lateness(spark):
    day14 = BASE_MS - 86_400_000
    df = raw_events(spark, [{"id": "1", "start_time": day14, "put_date": "20261015"}, {"id": "2", "start_time": None, "put_date": "20261015"}])
    assert ev.assign_event_date(df, 1).count() == 0
    kept = ev.assign_event_date(df, 2).collect()
    assert [(r.id, r.event_date) for r in kept] == [("1", dt.date(2026, 10, 14))]


def test_filter_events_null_half(spark):
    df = raw_events(spark, [
        {"id": "1", "start_time": 1, "product_id": "2102", "action_title": "sys_1001"},
        {"id": "2", "start_time": 1, "product_id": "2102", "action_title": None},
        {"id": "3", "start_time": 1, "product_id": "2102", "action_title": "SYS_1001"},
        {"id": "4", "start_time": None, "product_id": "1", "action_title": "x"},
    ])
    assert [r.id for r in ev.filter_events(df).collect()] == ["3"]


def test_library_paths(spark):
    res = spark.createDataFrame(
        [("r1", "m1", "doc", "c", "1,2,3|1,4||", "2026-02-01 00:00:00", "", "1", "1", "1", "20260101")],
        "rid string, file_md5 string, r_ext string, cid3 string, tid1_path string, create_time string, publish_time string, r_status string, row_timestamp string, row_status string, put_date string",
    )
    files = spark.createDataFrame([("m1", "10", "pdf", "1", "1", "20260101")], "file_md5 string, file_size string, file_extension string, row_timestamp string, row_status string, put_date string")
    aliases = spark.createDataFrame([("chapter", "3", "item3")], "kind string, raw string, canonical string")
    out = sorted((r.leaf, r.item_id) for r in rs.library_catalog(res, files, aliases).collect())
    assert out == [("3", "item3"), ("4", "")]


def test_visit_depth_band(spark):
    df = spark.createDataFrame([("p", "c", "pr", "ci", 6)], "product_id string, company string, province string, city string, action_count long")
    assert wb.visit_depth(df).collect()[0].band == "C"


def test_calendar_labels():
    assert school_year_start("2023-08-31") == dt.date(2022, 9, 1)
    assert school_year_start("2023-09-01") == dt.date(2023, 9, 1)
    assert iso_week_label("2018-12-31") == "2019-W01"


def test_purchase_conversion_percentage(spark):
    reg_ms = str(BASE_MS + 1000)
    users = spark.createDataFrame(
        [(u, "p", reg_ms) for u in ("u1", "u2", "u3")], "user_id string, product_id string, first_access_time string"
    )
    orders = spark.createDataFrame([("u1", "20261015")], "user_id string, put_date string")
    out = {r.window_days: (r.registrants, r.buyers, float(r.pct)) for r in cv.purchase_conversion(users, orders, "2026-10-15").collect()}
    assert out[1] == (3, 1, 33.33)
    assert out[30] == (3, 1, 33.33)


def test_order_lines_do_not_cross_apps(spark):
    cols = "id string, app_id string, app_order_id string, user_id string, sale_channel_id string, s_state string, s_create_time string, pay_time string, row_timestamp string, row_status string, put_date string"
    headers = spark.createDataFrame(
        [("h1", "A", "100", "u1", "c", "110", "2026-10-01 10:00:00", "0000-00-00 00:00:00", "1", "1", "20261001"),
         ("h2", "B", "100", "u2", "c", "110", "2026-10-01 10:00:00", "2026-10-02 10:00:00", "1", "1", "20261001")], cols
    )
    lines = spark.createDataFrame(
        [("l1", "A", "100", "i1", "2", "1", "1", "20261001"), ("l2", "B", "100", "i2", "x", "1", "1", "20261001")],
        "id string, app_id string, app_order_id string, product_id string, quantity string, row_timestamp string, row_status string, put_date string",
    )
    out = sorted((r.app_id, r.user_id, r.quantity, r.pay_day) for r in sa.order_lines(headers, lines, "20261015").collect())
    assert out == [("A", "u1", 2, None), ("B", "u2", None, dt.date(2026, 10, 2))]


def test_sales_cube_grouping_ids(spark):
    fact = spark.createDataFrame(
        [("a", "c", "u", "i", "s", "g", "C", "P", "01", "2026-10", 1)],
        "app_id string, channel string, user_id string, item_id string, subject string, grade string, country string, province string, grant_type string, pay_month string, quantity int",
    )
    gids = sorted(r.gid for r in sa.sales_cube(fact).collect())
    assert gids == sorted([143, 131, 207, 194, 189, 190, 223, 239, 255, 254, 243, 242, 206, 222, 195])


def test_sample_by_hour_quotas(spark):
    hour = 3_600_000
    rows = [{"id": f"a{i}", "start_time": BASE_MS + i, "put_date": "20261015"} for i in range(90)]
    rows += [{"id": f"b{i}", "start_time": BASE_MS + hour + i, "put_date": "20261015"} for i in range(9)]
    rows += [{"id": "c0", "start_time": BASE_MS + 2 * hour, "put_date": "20261015"}]
    df = raw_events(spark, rows)
    out = ev.sample_by_hour(df, target=10).groupBy("hour").count().collect()
    assert sorted(r["count"] for r in out) == [1, 1, 9]
    again = ev.sample_by_hour(df, target=10).select("id").collect()
    first = ev.sample_by_hour(df, target=10).select("id").collect()
    assert sorted(again) == sorted(first)


def test_sample_draws_each_event_once_while_there_are_others(spark):
    hour = 3_600_000
    rows = [{"id": f"a{i % 20}", "start_time": BASE_MS + i % 20, "put_date": f"2026101{i % 4}"} for i in range(400)]
    rows += [{"id": "b0", "start_time": BASE_MS + hour, "put_date": "20261015"}] * 100
    drawn = ev.sample_by_hour(raw_events(spark, rows), target=50).select("id").collect()
    assert Counter(r.id[0] for r in drawn) == {"a": 40, "b": 10}
    assert sorted(Counter(r.id for r in drawn if r.id != "b0").values()) == [2] * 20
    fewer = ev.sample_by_hour(raw_events(spark, rows), target=20).where("id <> 'b0'").select("id").collect()
    assert len(fewer) == len(set(fewer)) == 16


def test_visitor_lifetime_incremental_equals_full(spark):
    daily = spark.createDataFrame(
        [("p", "c", "u", "d", dt.date(2026, 10, d), "a", "C", "P", "Ci", "Di", BASE_MS + d, BASE_MS + d + 5, 3, 1, 1, 1) for d in (13, 14, 15)],
        "product_id string, company string, active_user string, device_id string, event_date date, remote_addr string, country string, province string, city string, district string, first_access_time long, last_access_time long, action_count long, launch_used_time long, launch_count long, session_count long",
    )
    full = ss.visitor_lifetime(daily, None).collect()
    prev = ss.visitor_lifetime(daily.where(F.col("event_date") < dt.date(2026, 10, 15)), None)
    inc = ss.visitor_lifetime(daily.where(F.col("event_date") == dt.date(2026, 10, 15)), prev).collect()
    assert full == inc
    assert full[0].active_days == 3


def test_item_lifetime_incremental_equals_full(spark):
    rows = spark.createDataFrame(
        [("p", "c", "P", "Ci", "u", "i", "bo1001", dt.date(2026, 10, d), 100 * d, d, d, "dev") for d in (14, 15)],
        "product_id string, company string, province string, city string, active_user string, item_id string, family string, event_date date, dwell_ms long, opens long, events long, device_id string",
    )
    full = it.item_user_lifetime(rows).collect()
    prev = it.item_user_lifetime(rows.where(F.col("event_date") == dt.date(2026, 10, 14)))
    inc = it.item_user_lifetime(rows.where(F.col("event_date") == dt.date(2026, 10, 15)), prev).collect()
    assert full == inc


def test_flatten_regions_orphans(spark):
    cols = "region_code string, region_name string, level string, parent_code string, is_leaf string, row_timestamp string, row_status string, put_date string"
    regions = spark.createDataFrame(
        [("1", "Prov", "1", "", "0", "1", "1", "20260000"), ("11", "City", "2", "1", "1", "1", "1", "20260000"),
         ("111", "Dist", "3", "11", "0", "1", "1", "20260000"), ("112", "Leafy", "3", "11", "1", "1", "1", "20260000"),
         ("99", "Orphan", "2", "9", "0", "1", "1", "20260000")], cols,
    )
    out = sorted((r.region_code, r.province, r.city, r.district) for r in en.flatten_regions(regions).collect())
    assert out == [("1", "Prov", "", ""), ("11", "Prov", "City", ""), ("111", "Prov", "City", "Dist")]


def test_dominant_area_ties(spark):
    df = spark.createDataFrame(
        [("u", "p", "C", "B", "x"), ("u", "p", "C", "A", "y"), ("u", "p", "C", None, None)],
        "active_user string, product_id string, country string, province string, city string",
    )
    r = en.dominant_area(df).collect()[0]
    assert (r.province, r.city, r.rows) == ("A", "y", 1)


def test_date_spine_labels(spark):
    from classpulse.operators.calendar import date_spine

    rows = {r.date.isoformat(): r for r in date_spine(spark, "2023-09-01", 3).collect()}
    assert sorted(rows) == ["2023-08-30", "2023-08-31", "2023-09-01"]
    assert rows["2023-08-31"].school_year_start == dt.date(2022, 9, 1)
    assert rows["2023-09-01"].school_year_start == dt.date(2023, 9, 1)
    assert date_spine(spark, "2018-12-31", 1).collect()[0].iso_week == "2019-W01"


def test_product_and_channel_dims(spark):
    codes = spark.createDataFrame([("2101",), ("2101",), ("",), (None,), ("3305",)], "product_id string")
    assert sorted(tuple(r) for r in en.product_dim(codes).collect()) == [("2101", None, "210"), ("3305", None, "330")]
    channels = spark.createDataFrame([("k1", "", "k0", "North"), ("k2", "k2", None, "South")], "key string, key_new string, key_old string, name string")
    assert sorted(tuple(r) for r in en.channel_dim(channels).collect()) == [("k0", "North"), ("k1", "North"), ("k2", "South")]


def test_answer_records_typed(spark):
    # Made-up answer rows for the test.
    landed = spark.createDataFrame(
        [("7", "u", "quiz", "c", "10", "8.5", "", "30.0", "1"), ("x", "v", "quiz", "c", "n/a", "1", "2", "3", "2")],
        "id string, user_id string, answer_type string, ctree_id string, total_points string, score string, score_ext string, time_consume string, complete_status string",
    )
    rows = sorted(en.answer_records(landed).collect(), key=lambda r: r.user_id)
    assert (rows[0].id, rows[0].score, rows[0].score_ext, rows[0].complete_status) == (7, 8.5, None, 1)
    assert (rows[1].id, rows[1].total_points) == (None, None)


def test_add_entitlements(spark):
    lines = spark.createDataFrame(
        [("A", "1", "l1", "u1", "i1", "c", "110", 2, dt.date(2026, 10, 1), dt.date(2026, 10, 1), "01")],
        "app_id string, app_order_id string, line_id string, user_id string, item_id string, channel string, s_state string, quantity int, create_day date, pay_day date, grant_type string",
    )
    # Made-up grants for the test: one live, one superseded by a delete-like status 2 version.
    grants = spark.createDataFrame(
        [("g1", "u2", "i2", "110", "2026-10-05 08:00:00", "1", "1", "20261005"),
         ("g2", "u3", "i3", "110", "2026-10-05 08:00:00", "1", "1", "20261005"),
         ("g2", "u3", "i3", "110", "2026-10-05 08:00:00", "2", "2", "20261006")],
        "id string, user_id string, item_id string, s_state string, s_create_time string, row_timestamp string, row_status string, put_date string",
    )
    out = sa.add_entitlements(lines, grants, product="P", channel="C").collect()
    added = [r for r in out if r.grant_type == "02"]
    assert [(r.user_id, r.quantity, r.pay_day) for r in added] == [("u2", 1, dt.date(2026, 10, 5))]


def test_lookup_dim(spark):
    df = spark.createDataFrame([("1", "a", "110"), ("2", "b", "100")], "id string, name string, s_state string")
    assert [tuple(r) for r in en.lookup_dim(df, ["id", "name"], "s_state = '110'").collect()] == [("1", "a")]
