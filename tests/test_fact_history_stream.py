"""The streamed version history doesn't depend on micro-batches, restarts, read-again or late messages."""

from __future__ import annotations

import datetime as dt

import pytest

from ringledger.operators.dimensions import ticket_lookups
from ringledger.sources.tables import read_table
from ringledger.streaming import fact_history
from tests.builders import call_centre, new_folder
from tests.test_messages import record, topic

OPEN = dt.datetime(2099, 12, 31)


def sent(serial, ident, status, minute):
    return record(serial, ident, f"<INCIDENT_STATUS>{status}</INCIDENT_STATUS><TIME_STAMP>2025/07/01 10:{minute:02d}:00</TIME_STAMP>")


def at(minute):
    return dt.datetime(2025, 7, 1, 10, minute)


#: Made-up messages, a list for each file: serial 4 comes late, 6 moves from interaction 2000000 to 1 and back, 9 moves to 0.
FILES = [
    [sent("2", "1", "OPEN", 1), sent("5", "1", "OPEN", 5), sent("6", "2000000", "OPEN", 6), sent("9", "3", "OPEN", 9), "<RECORD>broken"],
    [sent("4", "1", "CLOSED", 4), sent("6", "1", "CLOSED", 3)],
    [sent("9", "", "OPEN", 9), sent("6", "2000000", "CLOSED", 7), sent("7", "1", "OPEN", 2)],
]
EXPECTED = [(2, "KESTREL - 1", "OPEN", 0, at(1), at(4)), (4, "KESTREL - 1", "CLOSED", 0, at(4), at(5)),
            (5, "KESTREL - 1", "OPEN", 1, at(5), OPEN), (6, "KESTREL - 2000000", "CLOSED", 1, at(7), OPEN)]


@pytest.fixture(scope="module")
def lookups(spark):
    tables = call_centre(spark, [])
    return ticket_lookups(*[read_table(spark, tables, t) for t in ("support_areas", "customer_types", "agents")], 3)


def versions(spark, target):
    rows = fact_history.read_fact_history(spark, target).orderBy("archive_id").collect()
    return [(r.archive_id, r.source_system_identifier, r.query_status, r.active_flag, r.start_date, r.end_date) for r in rows]


def run(spark, lookups, source, root, files, checkpoint="checkpoint"):
    """Read what the topic holds, so many files at a time."""
    options = {"maxFilesPerTrigger": str(files), "recursiveFileLookup": "true"}
    fact_history.start_fact_history(spark, source, f"{root}/facts", f"{root}/{checkpoint}", "KESTREL", 3, lookups, options=options,
                                    available_now=True).awaitTermination()
    return versions(spark, f"{root}/facts")


def write_files(spark, source, numbers):
    for n in numbers:
        topic(spark, FILES[n], start_offset=10 * n, seconds=[10 * n + i for i in range(len(FILES[n]))]).coalesce(1).write.parquet(f"{source}/{n}")


def test_versions_are_the_same_in_any_steps(spark, lookups):
    source, steps, whole = new_folder(), new_folder(), new_folder()
    write_files(spark, source, [0])
    first = run(spark, lookups, source, steps, 1)
    assert [v[0] for v in first] == [2, 6, 9] and all(v[3] for v in first)
    write_files(spark, source, [1, 2])
    assert run(spark, lookups, source, steps, 1) == EXPECTED
    assert run(spark, lookups, source, whole, 10) == EXPECTED
    assert run(spark, lookups, source, steps, 1, "new-checkpoint") == EXPECTED


def test_a_stop_between_the_tables_loses_nothing(spark, lookups, monkeypatch):
    """The first attempt at the second batch replaces one table only; the same batch then comes again."""
    root = new_folder()
    batches = [topic(spark, f, start_offset=10 * n, seconds=[10 * n + i for i in range(len(f))]) for n, f in enumerate(FILES)]

    def writer():
        return fact_history.history_writer(f"{root}/facts", f"{root}/checkpoint", lambda b: fact_history.message_revisions(b, "KESTREL", 3, lookups))

    def stop(rows, number, path):
        if path.endswith("revisions"):
            raise OSError("the store is gone")
        replace(rows, number, path)

    replace = fact_history.replace_ranges
    writer()(batches[0], 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(fact_history, "replace_ranges", stop)
        writer()(batches[1], 1)
    again = writer()
    again(batches[1], 1)
    again(batches[2], 2)
    assert versions(spark, f"{root}/facts") == EXPECTED
