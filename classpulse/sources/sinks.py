"""Table sinks that make reruns and restarts idempotent.

Partitioned outputs are written in dynamic overwrite mode: only the
partitions present in the new result are replaced, every other partition is
left as it was. A rerun of a day, or a restart after a failure part way,
therefore leaves the same table. Snapshots (lifetime totals, current state)
go to their own dated folder, so a job never overwrites the path it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitions(
    df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "replace"
) -> None:
    """Write ``df`` partitioned by ``by``.

    ``mode='replace'`` replaces only the partitions present in ``df``;
    ``mode='append'`` adds rows (opt-in, since reruns then duplicate).
    """
    writer = df.write.partitionBy(*by).format(fmt)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(mode)
    writer.save(path)


def write_snapshot(df: DataFrame, root: str, day: str, fmt: str = "parquet") -> str:
    """Write a full snapshot to ``root/snapshot_day=<day>``; returns that path.

    Each day has its own folder, so building day D from the snapshot of D-1
    never reads and overwrites the same files.
    """
    path = f"{root.rstrip('/')}/snapshot_day={day}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table (dimensions, catalogs)."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_back(spark, path: str, like: DataFrame) -> DataFrame:
    """Read a table just written from ``like``, with ``like``'s schema (so an
    empty result reads back as an empty table instead of failing inference)."""
    return spark.read.schema(like.schema).parquet(path)


def publish_partitions(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Replace ``df``'s partitions under ``path`` and return the whole table read back."""
    write_partitions(df, path, by)
    return read_back(df.sparkSession, path, df)


def publish_day(df: DataFrame, path: str, by: str, day: str, within: Sequence[str] = ()) -> DataFrame:
    """Replace the one partition ``by=day`` under ``path`` with ``df`` and return the whole table read back.

    Unlike :func:`publish_partitions` this also empties the partition when
    ``df`` has no rows. All rows of ``df`` must belong to ``day``; ``within``
    names columns to partition the day by further.
    """
    df.drop(by).write.mode("overwrite").partitionBy(*within).parquet(f"{path}/{by}={day}")
    return read_back(df.sparkSession, path, df)


def publish_period(df: DataFrame, path: str, by: str, days: Sequence) -> DataFrame:
    """Replace the partitions ``by`` = each of ``days`` under ``path`` and return the whole table read back.

    Days of the period for which ``df`` has no row lose what an earlier run
    stored for them; days outside of it stay as they are.
    """
    folders = {day: f"{path}/{by}={day}" for day in days}
    before = {day: file_names(df.sparkSession, folder) for day, folder in folders.items()}
    write_partitions(df, path, [by])
    for day, folder in folders.items():
        # Every write gives its files new names, so a day that still has its old ones got no row.
        if file_names(df.sparkSession, folder) == before[day]:
            publish_day(df.limit(0), path, by, day)
    return read_back(df.sparkSession, path, df)


def publish_snapshot(df: DataFrame, root: str, day: str) -> DataFrame:
    """Write ``df`` as the snapshot of ``day`` and return it read back."""
    return read_back(df.sparkSession, write_snapshot(df, root, day), df)


def file_names(spark, path: str) -> set[str]:
    """Names of the data files in the folder ``path``; none if there is no such folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return {n for n in names if not n.startswith(("_", "."))}


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
