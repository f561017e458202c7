"""The incremental ticket load on a hand-worked two-load scenario, plus retry and backfill laws."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringledger.operators import loading
from ringledger.plans.ticket_load import InterruptedLoad, run_backfill, run_ticket_load
from ringledger.plans.warehouse import Warehouse
from ringledger.schemas import FACT_COLUMNS
from tests.builders import OPEN, T0, call_centre, line, new_folder

F1, F2, F10 = "1_TELVANA_Data_20250115_100000.csv", "2_TELVANA_Data_20250116_100000.csv", \
    "10_TELVANA_Data_20250117_100000.csv"
M1, M2, M10 = dt.datetime(2025, 1, 15, 10), dt.datetime(2025, 1, 16, 10), dt.datetime(2025, 1, 17, 10)
LOAD1, LOAD2 = dt.datetime(2025, 1, 15, 12), dt.datetime(2025, 1, 17, 12)

FIRST = [
    line(F1, 1, "1", M1),
    line(F1, 2, "2", M1, rating="BAD"),
    line(F1, 3, "2", M1, rating="BEST"),
    line(F1, 4, "3", M1, duration=None, rating="good"),
    line(F1, 5, "4", M1, agent_name="BO"),
    line(F1, 6, None, M1),
]
SECOND = [
    line(F2, 1, "1", M2, duration="120.0"),
    line(F2, 2, "2", M2, rating="WORST"),
    line(F2, 3, "3", M2),
    line(F10, 1, "2", M10, rating="NEUTRAL"),
    line(F10, 2, "5", M10, date_of_call="02302025093000"),
]
COUNTS = ["batch_count", "insert_count", "update_count", "duplicate_count", "upsert_count",
          "valid_count", "invalid_count", "data_valid_percentage"]


@pytest.fixture(scope="module")
def two_loads(spark):
    tables = call_centre(spark, FIRST)
    root = new_folder()
    first = run_ticket_load(spark, tables, root, "run-1", LOAD1, clock=lambda: LOAD1)
    # The second delivery arrives later: the same warehouse reads a folder holding both.
    tables2 = call_centre(spark, FIRST + SECOND)
    second = run_ticket_load(spark, tables2, root, "run-2", LOAD2, clock=lambda: LOAD2)
    return tables2, root, first, second


def test_first_load_counts(two_loads):
    _, _, first, _ = two_loads
    assert [first.metrics[c] for c in COUNTS] == [4, 4, 0, 0, 4, 2, 2, 50]
    assert first.highest_file == 1


def test_second_load_counts(two_loads):
    _, _, _, second = two_loads
    assert [second.metrics[c] for c in COUNTS] == [4, 1, 2, 1, 3, 2, 1, 67]
    assert second.highest_file == 10


def test_fact_history(spark, two_loads):
    tables, root, _, _ = two_loads
    facts = Warehouse(spark, tables, root).facts()
    rows = {(r.source_system_identifier, r.data_load_id): r for r in facts.collect()}
    assert len(rows) == 7
    assert sum(r.active_flag for r in rows.values()) == 5
    one = rows[("TELVANA - 1", 1)]
    assert one.source_hash_key == "a1bf919fb3f9ea65886492b420f9138a" and one.is_valid_data == 1
    three = rows[("TELVANA - 3", 1)]
    assert three.source_hash_key == "b98d17a42d9f7fa8292b0fe29291779d" and three.is_valid_data == 0
    assert rows[("TELVANA - 4", 1)].agent_id is None
    assert rows[("TELVANA - 2", 1)].customer_rating == 5
    assert rows[("TELVANA - 2", 2)].customer_rating == 3
    assert rows[("TELVANA - 5", 2)].interaction_date is None
    for key in ("TELVANA - 2", "TELVANA - 3"):
        old, new = rows[(key, 1)], rows[(key, 2)]
        assert old.active_flag == 0 and old.end_date == LOAD2 == new.start_date
    ids = sorted(r.csd_id for r in rows.values())
    assert ids == list(range(1, 8))


def test_no_new_files_writes_nothing(spark, two_loads):
    tables, root, _, _ = two_loads
    before = Warehouse(spark, tables, root).audit_events().count()
    result = run_ticket_load(spark, tables, root, "run-3", dt.datetime(2025, 2, 1))
    assert result.status == "no_new_files"
    assert Warehouse(spark, tables, root).audit_events().count() == before


def test_retry_after_crash_equals_clean_run(spark):
    tables = call_centre(spark, FIRST + SECOND)
    clean, crashed = new_folder(), new_folder()
    run_ticket_load(spark, tables, clean, "run-1", LOAD1, clock=lambda: LOAD1)
    with pytest.raises(InterruptedLoad):
        run_ticket_load(spark, tables, crashed, "run-1", LOAD1, clock=lambda: LOAD1, interrupt_after="fact_write")
    # The interrupted attempt is invisible until the retry commits.
    assert Warehouse(spark, tables, crashed).facts().count() == 0
    retry = run_ticket_load(spark, tables, crashed, "run-1", LOAD1, clock=lambda: LOAD1)
    assert retry.status == "SUCCESS" and retry.data_load_id == 1
    a = Warehouse(spark, tables, clean).facts()
    b = Warehouse(spark, tables, crashed).facts()
    assert sorted(a.collect()) == sorted(b.collect())
    runs = Warehouse(spark, tables, crashed).load_runs().collect()
    assert [(r.data_load_id, r.load_status) for r in runs] == [(1, "SUCCESS")]
    again = run_ticket_load(spark, tables, crashed, "run-1", LOAD1, clock=lambda: LOAD1)
    assert again.status == "already_loaded"


def test_backfill_equals_file_by_file_loads(spark):
    tables = call_centre(spark, FIRST + SECOND)
    one_pass, stepwise = new_folder(), new_folder()
    results = run_backfill(spark, tables, one_pass)
    assert [r.highest_file for r in results] == [1, 2, 10]
    load_time = None
    for name, modified in ((F1, M1), (F2, M2), (F10, M10)):
        load_time = modified if load_time is None or modified > load_time else load_time
        number = name.split("_")[0]
        run_ticket_load(spark, tables, stepwise, f"backfill__{number}", load_time,
                        clock=lambda t=load_time: t, only_files=[name])
    a = Warehouse(spark, tables, one_pass)
    b = Warehouse(spark, tables, stepwise)
    assert sorted(a.facts().collect()) == sorted(b.facts().collect())
    assert sorted(a.load_runs().drop("event_seq").collect()) == sorted(b.load_runs().drop("event_seq").collect())
    marks = a.sources().where(F.col("source_name") == "TELVANA").first()
    assert marks.last_loaded_record_id == 10


def test_backfill_writes_few_files(spark):
    """However many deliveries there are, their audit rows take one write, and each load's changes a file."""
    root = new_folder()
    names = [f"{n}_TELVANA_Data_20250115_100000.csv" for n in range(1, 6)]
    run_backfill(spark, call_centre(spark, [line(name, i, str(i), M1, duration=str(k)) for k, name in enumerate(names) for i in range(1, 40)]), root)
    assert len(list(Path(root, "load_audit").glob("*.parquet"))) == 1
    assert [len(list(Path(root, "fact_changes", f"load={n}").glob("*.parquet"))) for n in range(1, 6)] == [1] * 5


def test_many_active_versions_of_a_ticket_do_not_repeat_its_lines(spark):
    """A made-up history that left forty versions of each ticket open: the newest is compared, all are closed."""
    old = dict(source_id=3, source_hash_key="old", data_load_id=1, is_valid_data=1, active_flag=1, start_date=T0, end_date=OPEN)
    facts = [tuple((old | {"csd_id": 10 * n + t, "source_system_identifier": f"TELVANA - {t}"}).get(c) for c in FACT_COLUMNS)
             for n in range(40) for t in (1, 2)]
    tables, root = call_centre(spark, FIRST + SECOND, facts=facts), new_folder()
    newest = loading.newest_history(Warehouse(spark, tables, root).facts(), 3).select("source_system_identifier", "historic_csd_id")
    assert sorted(map(tuple, newest.collect())) == [("TELVANA - 1", 391), ("TELVANA - 2", 392)]
    results = run_backfill(spark, tables, root)
    assert [[r.metrics[c] for c in COUNTS[:4]] for r in results] == [[4, 2, 2, 0], [3, 0, 2, 1], [2, 1, 1, 0]]
    after = Warehouse(spark, tables, root).facts()
    assert after.where("source_hash_key = 'old' and active_flag = 1").count() == 0 and after.count() == 80 + 8


def test_a_second_attempt_replaces_what_the_first_one_wrote(spark):
    """The delivery was corrected in between: nothing of the failed attempt's versions may stay."""
    root = new_folder()
    with pytest.raises(InterruptedLoad):
        run_ticket_load(spark, call_centre(spark, FIRST), root, "run-1", LOAD1, clock=lambda: LOAD1, interrupt_after="fact_write")
    tables = call_centre(spark, FIRST[:1])
    run_ticket_load(spark, tables, root, "run-1", LOAD1, clock=lambda: LOAD1)
    assert [(r.csd_id, r.source_system_identifier) for r in Warehouse(spark, tables, root).facts().collect()] == [(1, "TELVANA - 1")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_load_matches_sql_apart_from_new_keys(spark, scale):
    from ringledger.plans import warehouse_reports
    from ringledger.plans.sql import compose
    from tests.conftest import data_dir, duck_rows, normalized

    tables = data_dir(scale)
    facts = warehouse_reports.incremental_ticket_load(spark, tables)
    _, expected = duck_rows(compose(warehouse_reports.FACTS_AFTER_LOAD_WITHOUT_KEYS_SQL), tables)
    assert normalized(facts.drop("csd_id").collect()) == normalized(expected)
    base = spark.read.parquet(f"{tables}/interaction_versions.parquet")
    top = base.agg(F.max("csd_id")).first()[0] or 0
    new_ids = sorted(r.csd_id for r in facts.where(F.col("csd_id") > top).collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
