"""Erasing accounts leaves every stored table as if their events had never been there."""

import datetime as dt
import glob
import os

from classpulse.config import DEFAULTS
from classpulse.operators import items as it
from classpulse.operators import sessions as ss
from classpulse.plans import common, items, privacy
from classpulse.session import ensure_checkpoint_dir
from classpulse.sources.sinks import publish_period
from classpulse.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tables_are_as_if_the_events_had_never_been_there(spark, sf0001, tmp_path):
    t, root = Tables(spark, sf0001), str(tmp_path)
    erased = {r.user_id for r in privacy.deleted_accounts(t).collect()}
    privacy.store_history(t, root)
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/*/event_date=*/*.parquet")}
    touched = privacy.erase_stored_accounts(t, root, privacy.deleted_accounts(t))
    assert erased and 0 < len(touched) < 45
    untouched = {p: at for p, at in files.items() if not any(f"event_date={d}" in p for d in touched)}
    assert untouched and all(os.stat(p).st_mtime_ns == at for p, at in untouched.items())

    events = common.clean(t, DEFAULTS.history_start, DEFAULTS.day)
    events = events.where(~events.active_user.isin(*erased) | events.active_user.isNull())
    daily = ss.visitor_daily(ss.device_sessions(events))
    reading = it.item_user_daily(items.sessions_between(t, "", "", DEFAULTS, events))
    expected = {
        "visitor_daily": daily, f"visitor_lifetime/snapshot_day={DEFAULTS.day}": ss.visitor_lifetime(daily, None),
        f"item_user_lifetime/snapshot_day={DEFAULTS.day}": it.item_user_lifetime(reading),
    }
    for table, rows in expected.items():
        assert _rows(spark.read.parquet(f"{root}/{table}").select(*rows.columns)) == _rows(rows), table
    assert privacy.erase_stored_accounts(t, root, privacy.deleted_accounts(t)) == []


def test_days_are_written_once(spark, tmp_path):
    """Replacing days stores their rows in the table alone, not in the checkpoint folder first."""
    kept = ensure_checkpoint_dir(spark).removeprefix("file:") + "/**"
    before = set(glob.glob(kept, recursive=True))
    period = [dt.date(2026, 9, d) for d in (1, 2)]
    rows = spark.createDataFrame([(1, period[0])], "id int, day date")
    for _ in range(2):
        assert _rows(publish_period(rows, str(tmp_path / "table"), "day", period)) == [(1, period[0])]
    assert set(glob.glob(kept, recursive=True)) == before
