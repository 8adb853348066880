"""Sources and sinks: change-log landing, shard predicates, schema drift, export bounds."""

from classpulse.operators import entities as en
from classpulse.operators import events as ev
from classpulse.sources.sinks import publish_partitions, write_partitions
from tests.test_cases import raw_events


def test_dynamic_replace_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("1", "a", "20261014"), ("2", "b", "20261015")], "id string, v string, put_date string")
    write_partitions(df, path, ["put_date"])
    again = spark.createDataFrame([("3", "c", "20261015")], "id string, v string, put_date string")
    back = publish_partitions(again, path, ["put_date"])
    assert sorted((r.id, r.put_date) for r in back.collect()) == [("1", "20261014"), ("3", "20261015")]


def test_events_as_maps_text_values(spark):
    df = raw_events(spark, [{"id": "a", "start_time": 12, "active_type": None, "put_date": "20261015"}])
    fields = ev.events_as_maps(df).collect()[0].fields
    assert len(fields) == 28 and fields["start_time"] == "12" and fields["active_type"] == ""


def test_conform_sources(spark):
    a = spark.createDataFrame([("u1", "Ann")], "user_id string, real_name string")
    b = spark.createDataFrame([("s01_u2", "Bo")], "user_id string, nick_name string")
    out = en.conform_sources([
        (a, [("user_id", "user_id"), ("name", "real_name"), ("source", "")]),
        (b, [("user_id", "split_part(user_id, '_', 2)"), ("name", "nick_name"), ("source", "'tenant'")]),
    ])
    assert sorted(tuple(r) for r in out.collect()) == [("u1", "Ann", ""), ("u2", "Bo", "tenant")]


def test_event_day_of_corrupt_clock_is_missing(spark):
    # A made-up event whose client clock is far outside any real date.
    df = raw_events(spark, [{"id": "a", "start_time": 10**18, "put_date": "20261015"}])
    assert ev.assign_event_date(df, 3).count() == 0
    hours = ev.sample_by_hour(df, target=1).count()
    assert hours == 0
