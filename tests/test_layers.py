"""Differences between two copies, and the repair of stored clean events."""

import os
from classpulse.plans import common, events
from classpulse.sources.tables import Tables


def test_a_second_repair_finds_nothing(spark, sf0001, tmp_path):
    first, last = "2026-09-01", "2026-09-10"
    t, path = Tables(spark, sf0001), str(tmp_path / "clean_events")
    common.clean(t, first, last).write.partitionBy("event_date").parquet(path)
    files = {d: os.listdir(f"{path}/{d}") for d in os.listdir(path) if d.startswith("event_date=")}
    found = events.repair_stored_events(t, path, first, last).collect()
    days = {f"event_date={r.event_date}" for r in found}
    assert found and len(days) < len(files)
    assert all(os.listdir(f"{path}/{d}") == names for d, names in files.items() if d not in days)
    assert events.repair_stored_events(t, path, first, last).count() == 0
