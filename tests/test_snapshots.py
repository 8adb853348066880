"""Snapshots in buckets: same rows as a plain merge, and the history stays where it is."""

from pyspark.sql import functions as F

from classpulse.sources import snapshots as sn

KEYS = ["account", "item"]


def _merge(today, previous):
    return previous.unionByName(today).groupBy(*KEYS).agg(F.sum("n").alias("n"))


def _day(spark, start, stop):
    rows = spark.range(start, stop)
    return rows.select(F.when(F.col("id") % 7 > 0, F.col("id") % 50).cast("string").alias("account"), (F.col("id") % 11).alias("item"), F.lit(1).cast("long").alias("n"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_adding_a_day_moves_only_the_day(spark, tmp_path):
    root, none = str(tmp_path / "totals"), _day(spark, 0, 0)
    first, second = _day(spark, 0, 5000), _day(spark, 4000, 9000)
    sn.publish_buckets(_merge(first, none), root, "1", KEYS, buckets=5)
    plans = []

    def merge(today, previous):
        out = _merge(today, previous)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    merged = _rows(sn.add_day(merge, second, f"{root}/snapshot_day=1", root, "2", KEYS))
    assert merged == _rows(_merge(second, first))
    assert sn.bucket_count(spark, f"{root}/snapshot_day=2") == 5
    above_union = plans[0].split("Union")[0]
    assert "Exchange" not in above_union and "Bucketed: true" in plans[0]
    # A rerun replaces the snapshot, and one stored as plain files can be continued too.
    assert _rows(sn.add_day(_merge, second, f"{root}/snapshot_day=1", root, "2", KEYS)) == merged
    _merge(first, none).write.parquet(f"{root}/plain")
    assert _rows(sn.add_day(_merge, second, f"{root}/plain", root, "3", KEYS)) == merged
