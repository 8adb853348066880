"""Daily jobs: incremental snapshots equal full recomputes, reruns replace, plans stay JVM-side."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from classpulse.config import RunSettings, day_ms
from classpulse.operators import conversion as cv
from classpulse.operators.events import sample_by_hour
from classpulse.plans import audience, events, items, visitors
from classpulse.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_visitor_lifetime_from_yesterday_equals_bootstrap(spark, sf001, tmp_path):
    day = RunSettings()
    before = day.with_day((dt.date.fromisoformat(day.day) - dt.timedelta(days=1)).isoformat())
    out = str(tmp_path / "wh")
    visitors.visitor_lifetime(spark, sf001, before, out_dir=out).count()
    prev = f"{out}/visitor_lifetime/snapshot_day={before.day}"
    inc = visitors.merge_visitor_lifetime(spark, sf001, prev, day, out_dir=str(tmp_path / "wh2"))
    full = visitors.visitor_lifetime(spark, sf001, day, out_dir=str(tmp_path / "wh3"))
    assert _rows(inc) == _rows(full)


def test_item_lifetime_from_yesterday_equals_bootstrap(spark, sf001, tmp_path):
    day = RunSettings()
    before = day.with_day((dt.date.fromisoformat(day.day) - dt.timedelta(days=1)).isoformat())
    out = str(tmp_path / "wh")
    items.item_user_lifetime(spark, sf001, before, out_dir=out).count()
    prev = f"{out}/item_user_lifetime/snapshot_day={before.day}"
    inc = items.item_user_lifetime(spark, sf001, day, previous_snapshot=prev, out_dir=str(tmp_path / "wh2"))
    full = items.item_user_lifetime(spark, sf001, day, out_dir=str(tmp_path / "wh3"))
    assert _rows(inc) == _rows(full)


def test_clean_day_rerun_replaces_only_its_partition(spark, sf001, tmp_path):
    out = str(tmp_path / "wh")
    s14 = RunSettings(day="2026-10-14")
    s15 = RunSettings()
    events.clean_events_daily(spark, sf001, s14, out_dir=out).count()
    first = _rows(events.clean_events_daily(spark, sf001, s15, out_dir=out))
    again = _rows(events.clean_events_daily(spark, sf001, s15, out_dir=out))
    assert first == again
    table = spark.read.parquet(f"{out}/clean_events")
    days = sorted(r.event_date.isoformat() for r in table.select("event_date").distinct().collect())
    assert days == ["2026-10-14", "2026-10-15"]
    assert table.count() == table.dropDuplicates(["group_id", "action_title", "start_time"]).count()


def test_plans_have_no_python_evaluation(spark, sf001):
    for job in (audience.audience_daily, items.item_sessions, visitors.device_sessions):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = visitors.device_sessions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(put_date), IsNotNull(start_time)" in plan


def test_sales_cube_slices_equal_plain_group_by(spark, sf001):
    from classpulse.operators import sales as sa
    from classpulse.plans import sales as sp

    fact = sp.fact_of(Tables(spark, sf001), RunSettings()).cache()
    cube = sa.sales_cube(fact).cache()
    for extra in sa.CUBE_SETS:
        cols = ["app_id", "channel", *extra]
        gid = sum(1 << (len(sa.CUBE_COLUMNS) - 1 - i) for i, c in enumerate(sa.CUBE_COLUMNS) if c not in cols)
        plain = fact.groupBy(*cols).agg(F.count_distinct("user_id").alias("buyers"), F.sum("quantity").cast("long").alias("quantity"))
        slice_ = cube.where(F.col("gid") == gid).select(*cols, "buyers", "quantity")
        assert _rows(slice_) == _rows(plain), extra


def test_day_runner_merges_yesterday_and_matches_bootstrap(spark, sf001, tmp_path):
    from classpulse.plans import daily

    out = str(tmp_path / "wh")
    tables = daily.replay(spark, sf001, "2026-10-14", "2026-10-15", RunSettings(), out)
    assert "visitor_lifetime" in tables and "sales_cube" in tables
    merged = spark.read.parquet(f"{out}/visitor_lifetime/snapshot_day=2026-10-15").select(*visitors.LIFETIME_OUT)
    full = visitors.visitor_lifetime(spark, sf001, RunSettings(), out_dir=str(tmp_path / "full"))
    assert _rows(merged) == _rows(full)
    items_merged = spark.read.parquet(f"{out}/item_user_lifetime/snapshot_day=2026-10-15")
    items_full = items.item_user_lifetime(spark, sf001, RunSettings(), out_dir=str(tmp_path / "full2"))
    assert _rows(items_merged.select(*items_full.columns)) == _rows(items_full)
    report = spark.read.parquet(f"{out}/audience_daily").where("report_day = '2026-10-15'").drop("report_day")
    assert _rows(report) == _rows(audience.audience_daily(spark, sf001))


def test_sample_counts_per_hour_equal_quotas(spark, sf001):
    import duckdb

    from classpulse.plans import events as ep

    got = {r.hour.replace(tzinfo=None): r["count"] for r in ep.sample_by_hour(spark, sf001).groupBy("hour").count().collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH h AS (
          SELECT make_timestamp(CAST(floor(start_time / 3600000) AS BIGINT) * 3600000000) AS hour, count(*) AS n
          FROM read_parquet('{sf001}/action_log.parquet') WHERE start_time IS NOT NULL GROUP BY 1
        ), t AS (SELECT sum(n) AS total FROM h)
        SELECT hour, least(n, greatest(1, CAST(round(round(20000 * total / 1000000) * n / total) AS BIGINT))) AS quota FROM h, t
    """).fetchall()
    assert got == {h: q for h, q in rows}


def test_item_usage_cube_slices_equal_plain_group_by(spark, sf001):
    from classpulse.operators import items as it
    from classpulse.plans import items as ip

    rows = ip._lifetime_with_items(Tables(spark, sf001), RunSettings()).cache()
    cube = it.item_usage_cube(rows).cache()
    gids = sorted(r.gid for r in cube.select("gid").distinct().collect())
    assert len(gids) == 15
    for gid in gids:
        cols = [c for i, c in enumerate(it.CUBE_COLUMNS) if not gid & (1 << (len(it.CUBE_COLUMNS) - 1 - i))]
        plain = rows.groupBy(*cols).agg(
            F.sum("dwell_ms").cast("long").alias("dwell_ms"), F.count_distinct("active_user").alias("users")
        )
        assert _rows(cube.where(F.col("gid") == gid).select(*cols, "dwell_ms", "users")) == _rows(plain), cols


def test_engagement_distribution_bands(spark):
    import datetime as d


    from classpulse.operators import audience as au

    # Made-up sessions: one device with 7 launches and 4000 s, one guest device with 1 launch and 30 s.
    sessions = spark.createDataFrame(
        [("p", "c", "pr", "d1", "u1", 7, 4000), ("p", "c", "pr", "d2", "", 1, 30)],
        "product_id string, company string, province string, device_id string, active_user string, launch_count long, launch_used_time long",
    ).withColumn("event_date", F.lit(d.date(2026, 10, 15)))
    out = au.engagement_distribution(sessions).where("gid = 0").collect()
    got = sorted((r.dimension, r.bucket, r.member_type, r.devices) for r in out)
    assert got == [
        ("launches", "1", "guest", 1), ("launches", "5+", "member", 1),
        ("per_launch", "30-60", "guest", 1),
        ("per_launch", "300-600", "member", 1),
        ("seconds", "0-60", "guest", 1), ("seconds", "3600+", "member", 1),
    ]


def test_approx_devices_within_error(spark):
    import os


    from classpulse.plans import audience as ap
    from classpulse.plans import common

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    s = RunSettings()
    approx = ap.approx_audience_daily(spark, sf, s)
    dev = F.col("device_id")
    exact = (
        common.clean(Tables(spark, sf), s.history_start, s.history_end, s)
        .where(F.col("country") == s.home_country)
        .groupBy("product_id", "province", "event_date")
        .agg(F.count_distinct(F.when(dev.isNotNull() & (dev != ""), dev)).alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    j = approx.join(exact, ["product_id", "province", "event_date"], "full").collect()
    assert all(r.events == r.n for r in j)
    ok = [abs(r.devices - r.exact) <= 0.05 * max(r.exact, 1) for r in j]
    assert sum(ok) >= 0.95 * len(ok)


def test_rerun_without_rows_empties_the_day_only(spark, tmp_path):
    from classpulse.sources.sinks import publish_day

    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, dt.date(2026, 10, 14)), (2, dt.date(2026, 10, 15))], "id int, event_date date")
    for day in ("2026-10-14", "2026-10-15"):
        publish_day(rows.where(rows.event_date == day), path, "event_date", day)
    left = publish_day(rows.limit(0), path, "event_date", "2026-10-15")
    assert [tuple(r) for r in left.collect()] == [(1, dt.date(2026, 10, 14))]


def test_month_backfill_drops_days_without_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "wh")
    first = events.clean_events_backfill_month(spark, sf0001, RunSettings(), "2026-10", out)
    assert first.select("event_date").distinct().count() > 20
    empty = events.clean_events_backfill_month(spark, sf0001, RunSettings(noise_product=None), "2020-01", out)
    assert empty.count() == 0 and first.count() > 0


def test_bootstrap_stores_the_whole_visitor_history(spark, sf0001, tmp_path):
    out = str(tmp_path / "wh")
    visitors.sessions_and_visitors_daily(spark, sf0001, RunSettings(), out_dir=out)
    stored = spark.read.parquet(f"{out}/visitor_daily")
    audience.audience_reports_daily(spark, sf0001, RunSettings(), out_dir=out, daily_history=stored)
    reported = spark.read.parquet(f"{out}/active_accounts").drop("report_day")
    expected = audience.active_accounts(spark, sf0001)
    assert _rows(reported.select(*expected.columns)) == _rows(expected)


def test_action_trend_reads_only_its_actions_and_no_addresses(spark, sf0001):
    plan = items.action_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "In(action_title" in plan and "ip_ranges" not in plan and "start_ip" not in plan


@pytest.mark.parametrize(
    "job, unread",
    [
        (events.event_volume, ("soft", "hardware", "remote_addr", "passive_obj", "company")),
        (visitors.device_sessions, ("soft", "passive_obj", "request_param")),
        (items.action_trend, ("soft", "passive_obj", "active_user", "remote_addr")),
    ],
)
def test_jobs_read_only_the_columns_they_need(spark, sf0001, job, unread):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "action_title#" in plan and not [c for c in unread if f" {c}#" in plan or f",{c}#" in plan]


def test_export_of_a_range_without_events_is_empty(spark, sf0001, tmp_path):
    none = events.export_event_log(spark, sf0001, start="2020-01-01", end="2020-01-02", out_dir=str(tmp_path))
    assert none.count() == 0


def test_channel_names_and_answers_equal_duckdb(spark, sf0001):
    import duckdb

    from classpulse.plans import entities

    con = duckdb.connect()
    expected = con.execute(f"""
        SELECT DISTINCT company, name FROM (
          SELECT unnest([key, key_new, key_old]) AS company, name FROM '{sf0001}/code_names.parquet' WHERE kind = 'channel'
        ) WHERE company <> ''""").fetchall()
    assert _rows(entities.channel_dim(spark, sf0001)) == sorted(expected, key=repr)
    ids, last = con.execute(f"""
        SELECT count(*), sum(try_cast(trim(score) AS DOUBLE)) FROM (
          SELECT id, arg_max(score, put_date) AS score FROM '{sf0001}/answer_log.parquet' GROUP BY id)""").fetchone()
    got = entities.answer_records(spark, sf0001).selectExpr("count(*)", "sum(score)", "count(DISTINCT id)").first()
    assert got[0] == got[2] == ids and abs(got[1] - last) < 1e-6


def test_entitlements_add_one_line_per_active_grant(spark, sf0001):
    from classpulse.plans import sales

    s = RunSettings()
    lines = sales.order_lines(spark, sf0001, s).count()
    both = sales.order_lines_with_entitlements(spark, sf0001, s)
    granted = both.where("app_id = '11120101'")
    assert granted.count() == granted.select("line_id").distinct().count() > 0
    assert both.count() == lines + granted.count() and granted.where("quantity <> 1").count() == 0


def test_signup_conversion_by_hand(spark):
    noon = day_ms("2026-10-15") + 43_200_000
    users = spark.createDataFrame(
        [(u, "p", "c", str(noon)) for u in ("new", "known", "elsewhere")] + [("older", "p", "c", str(noon - 86_400_000 * 9))],
        "user_id string, product_id string, company string, first_access_time string",
    )
    area = spark.createDataFrame(
        [("new", "d1", "north"), ("known", "d2", "north"), ("elsewhere", "d3", "south"), ("older", "d4", "north")],
        "active_user string, device_id string, province string",
    ).withColumn("product_id", F.lit("p")).withColumn("company", F.lit("c"))
    # On the day: one new account device, one new guest, two guests known from before, one known account.
    daily = spark.createDataFrame(
        [("new", "d1"), ("", "g1"), ("", "g2"), (None, "g3"), ("known", "d2")], "active_user string, device_id string"
    ).select("*", F.lit("p").alias("product_id"), F.lit("c").alias("company"), F.lit("north").alias("province"), F.lit(dt.date(2026, 10, 15)).alias("event_date"))
    first_seen = daily.where("device_id IN ('d1', 'g1')")
    got = cv.signup_conversion(users, area, daily, first_seen, "2026-10-15")
    north = got.where("province = 'north' AND company = 'c'").first()
    assert (north.r, north.n, north.d, north.g) == (2, 1, 2, 2)
    assert (north.r_minus_n, north.new_rate, north.guest_rate) == (1, 0.5, 0.5)
    everywhere = got.where("province IS NULL AND company IS NULL").first()
    assert (everywhere.r, everywhere.n, everywhere.d, everywhere.g) == (3, 1, 2, 2)


def test_history_sample_is_written_by_event_day(spark, sf0001, tmp_path):
    lines = events.history_sample_export(spark, sf0001, out_dir=str(tmp_path))
    sample = events.sample_by_hour(spark, sf0001)
    per_day = sample.groupBy(F.date_format("hour", "yyyyMMdd").alias("event_day")).count()
    assert _rows(lines.groupBy("event_day").count()) == _rows(per_day)
    assert _rows(lines.select(F.split_part("line", F.lit("~"), F.lit(1)))) == _rows(sample.select("id"))


def test_sample_does_not_depend_on_the_join(spark, sf0001):
    log = Tables(spark, sf0001).action_log
    assert _rows(sample_by_hour(log).select("id")) == _rows(sample_by_hour(log, max_broadcast_hours=0).select("id"))
