"""Hourly totals of the topic don't depend on where micro-batches end, on restarts or on read-again messages."""

from __future__ import annotations

import datetime as dt

from ringledger.sources.tables import read_published
from ringledger.streaming import monitor
from ringledger.streaming.monitor import start_monitor
from tests.builders import new_folder
from tests.test_messages import record, topic

def run(spark, source, root, files):
    """Read what the topic holds, so many files at a time."""
    options = {"maxFilesPerTrigger": str(files), "recursiveFileLookup": "true"}
    start_monitor(spark, source, f"{root}/hours", f"{root}/checkpoint", options=options, available_now=True).awaitTermination()
    return sorted(tuple(r) for r in read_published(spark, f"{root}/hours").collect())


def contact(serial, status, duration):
    return record(serial, "1", f"<STATUS_OF_INTERACTION>{status}</STATUS_OF_INTERACTION><CONTACT_DURATION>{duration}</CONTACT_DURATION>")


def test_totals_are_the_same_in_any_steps(spark):
    """Made-up messages in three files; the second and third also repeat the first one's."""
    source, whole, steps = new_folder(), new_folder(), new_folder()
    first = topic(spark, [contact("1", "CUSTOMER DROPPED", "0:00:10"), contact("2", "TRANSFERRED", "0:01:00"), "<RECORD>broken"], seconds=[0, 1, 3600])
    later = topic(spark, [contact("1", "customer dropped", ""), contact("x", "CUSTOMER DROPPED", "0:00:30")], start_offset=70_000, seconds=[5, 7200])
    first.coalesce(1).write.parquet(f"{source}/a")
    assert len(run(spark, source, steps, 1)) == 2
    first.unionAll(later).coalesce(1).write.parquet(f"{source}/b")
    first.coalesce(1).write.parquet(f"{source}/c")
    start = first.first()["timestamp"].replace(minute=0, second=0, microsecond=0)
    expected = [(start, 3, 0, 1, 35.0), (start + dt.timedelta(hours=1), 1, 1, 0, None), (start + dt.timedelta(hours=2), 1, 1, 0, None)]
    assert run(spark, source, steps, 1) == expected
    assert run(spark, source, whole, 10) == expected


def test_a_long_topic_is_read_in_bounded_steps(spark, monkeypatch):
    """Made-up messages in two files, each as large as a micro-batch may be."""
    monkeypatch.setattr(monitor, "BATCH_BYTES", 1)
    source, root = new_folder(), new_folder()
    for name, offset in (("a", 0), ("b", 10)):
        topic(spark, [contact("1", "TRANSFERRED", "")], start_offset=offset).coalesce(1).write.parquet(f"{source}/{name}")
    query = start_monitor(spark, source, f"{root}/hours", f"{root}/checkpoint", options={"recursiveFileLookup": "true"}, available_now=True)
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 2
    assert [r.messages for r in read_published(spark, f"{root}/hours").collect()] == [2]
