"""Lifetime snapshots stored in buckets by key, so that adding a day doesn't move the history.

A snapshot of D is the snapshot of D-1 merged with one day. Stored as plain files,
all of it would be dealt by key again every day. Here each bucket holds the rows of
its keys; only the new day is dealt to the buckets, and each task merges one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file of this name in a snapshot's folder, followed by a number, tells its buckets. Readers of the data skip it.
MARKER = "_buckets-"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int) -> str:
    """Name of the session's table over the files in ``path``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spec = f"({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{path}'"
    name = f"snapshot_{hashlib.sha1(spec.encode()).hexdigest()[:20]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {spec}")
    return name


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """How many buckets the snapshot in ``path`` has; ``None`` if it is stored as plain files."""
    folder, files = _folder(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return next((int(n.removeprefix(MARKER)) for n in names if n.startswith(MARKER)), None)


def publish_buckets(df: DataFrame, root: str, day: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the snapshot of ``day`` in buckets by ``keys`` and return it read back.

    ``buckets`` defaults to the session's number of shuffle partitions. The files can be read like any other Parquet folder.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{root.rstrip('/')}/snapshot_day={day}"
    name = _table(spark, path, df.schema, keys, buckets)
    df.write.insertInto(name, overwrite=True)
    folder, files = _folder(spark, f"{path}/{MARKER}{buckets}")
    files.create(folder, True).close()
    return spark.read.schema(df.schema).parquet(path)


def add_day(
    merge: Callable[[DataFrame, DataFrame], DataFrame], today: DataFrame, previous: str, root: str, day: str, keys: Sequence[str]
) -> DataFrame:
    """Write ``merge(today, snapshot)`` as the snapshot of ``day``; ``previous`` is the folder of the snapshot before.

    ``merge`` groups the rows of both by ``keys``.
    """
    spark = today.sparkSession
    buckets = bucket_count(spark, previous)
    snapshot = spark.read.parquet(previous)
    if buckets is not None:
        name = _table(spark, previous, snapshot.schema, keys, buckets)
        spark.catalog.refreshTable(name)
        snapshot = spark.table(name)
        today = today.repartition(buckets, *keys)
    return publish_buckets(merge(today, snapshot), root, day, keys, buckets)
