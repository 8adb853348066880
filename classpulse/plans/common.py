"""Shared building blocks of the jobs: table access, clean events, warehouse paths."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import events as ev
from classpulse.session import shared_dir
from classpulse.sources.tables import Tables


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the tables a job publishes: under the session's shared folder,
    one per input folder, so reruns over the same input replace their own output."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/warehouse-{tag}"


def days(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a = dt.date.fromisoformat(first) if isinstance(first, str) else first
    b = dt.date.fromisoformat(last) if isinstance(last, str) else last
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def clean(
    t: Tables, first: str, last: str | None = None, s: RunSettings = DEFAULTS,
    actions: Sequence[str] | None = None, columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean events of every event day in [first, last].

    ``actions`` keeps only these action codes, already in the scan; ``columns``
    names the columns needed, so that no others are read (``None``: all).
    """
    # The action is part of the deduplication key, so filtering first changes no other row.
    raw = t.action_log if actions is None else t.action_log.where(F.col("action_title").isin(list(actions)))
    return ev.clean_events(raw, t.ip_ranges, t.code_aliases, first, last or first, s, columns=columns)


def history_clean(t: Tables, s: RunSettings = DEFAULTS, through: str | None = None) -> DataFrame:
    """Clean events from the start of the history through ``through`` (default: its end)."""
    return clean(t, s.history_start, through or s.history_end, s)


def on_day(df: DataFrame, day: str, col: str = "event_date") -> DataFrame:
    return df.where(F.col(col) == F.lit(day).cast("date"))
