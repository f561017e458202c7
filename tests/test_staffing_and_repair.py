"""Contacts in progress, lost numbers and repaired histories against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from ringledger.operators.history import history_integrity
from ringledger.operators.kpis import peak_contact_load
from ringledger.operators.quality import sequence_gaps
from ringledger.plans.ticket_load import run_ticket_load
from ringledger.plans.warehouse import Warehouse
from ringledger.plans.warehouse_reports import repair_fact_history
from ringledger.schemas import FACT_SCHEMA
from tests.builders import call_centre, line, new_folder

T0 = dt.datetime(2025, 1, 1)
OPEN = dt.datetime(2099, 12, 31)


def fact(csd_id, ticket, began=T0, handle=60, work=0, active=1, start=T0, end=OPEN, source=3):
    return (csd_id, source, f"TELVANA - {ticket}", 1, began, 10, "COMPLETED", "CALL", 20, handle, work, 1, "RESOLVED", "S", 3,
            "h" * 32, 1, 1, active, start, end)


def test_peaks_equal_counting_at_every_start(spark):
    """Made-up contacts over three days; some run past midnight, touch, start together or last no time."""
    draw = random.Random(5)
    contacts = [(draw.choice([1, 3, 3, 3]), T0 + dt.timedelta(minutes=5 * draw.randrange(860)), draw.choice([None, 0, 300, 900, 40_000]),
                 draw.choice([None, -300, 0, 600])) for _ in range(400)]
    rows = [fact(i, i, began, handle, work, source=source) for i, (source, began, handle, work) in enumerate(contacts)]
    busy = [(s, b, b + dt.timedelta(seconds=h + (w or 0))) for s, b, h, w in contacts if h is not None and h + (w or 0) > 0]
    expected = {}
    for source, began, _ in sorted(busy, key=lambda c: c[1]):
        load = sum(s == source and b <= began < e for s, b, e in busy)
        count, peak, time = expected.get((source, began.date()), (0, 0, None))
        expected[source, began.date()] = (count + 1, max(peak, load), began if load > peak else time)
    got = peak_contact_load(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert {(r.source_id, r.contact_day): (r.contacts, r.peak_contacts, r.peak_time) for r in got} == expected
    assert peak_contact_load(spark.createDataFrame([], FACT_SCHEMA)).count() == 0


def test_gaps_inside_and_between_blocks(spark):
    numbers = [-9, -8, 1, 2, 2, 3, 7, 8, 40, None]
    rows = [(1, n) for n in numbers] + [(2, 5)]
    gaps = sequence_gaps(spark.createDataFrame(rows, "source_id long, number long"), block_bits=2).collect()
    assert sorted(tuple(g) for g in gaps) == [(1, -7, 0, 8), (1, 4, 6, 3), (1, 9, 39, 31)]


def test_repaired_history_is_whole_and_loads_go_on_from_it(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    facts = [fact(1, 1, start=day(0)), fact(2, 1, start=day(2)), fact(3, 1, start=day(2)),
             fact(4, 2, active=0, start=day(0), end=day(1)), fact(5, 2, active=0, start=day(3), end=day(4))]
    tables, root = call_centre(spark, [line("1_TELVANA_Data_20250115_120000.csv", 1, "1", T0)], facts=facts), new_folder()
    repaired = repair_fact_history(spark, tables, root)
    ends = {r.csd_id: (r.active_flag, r.end_date) for r in repaired.collect()}
    assert ends == {1: (0, day(2)), 2: (0, day(2)), 3: (1, OPEN), 4: (0, day(3)), 5: (1, OPEN)}
    assert history_integrity(repaired).count() == 0
    assert sorted(repair_fact_history(spark, tables, root).collect()) == sorted(repaired.collect())
    run_ticket_load(spark, tables, root, "run-1", "2026-01-01 00:00:00", clock=lambda: dt.datetime(2026, 1, 1))
    loaded = Warehouse(spark, tables, root).facts()
    assert loaded.count() == 6 and history_integrity(loaded).count() == 0
    assert sorted(repair_fact_history(spark, tables, root).collect()) == sorted(loaded.collect())
