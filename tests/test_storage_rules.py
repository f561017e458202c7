"""What the load log, the archive and the text rules must keep to in less usual situations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ringledger.functions.text import lenient_int, parse_fixed_timestamp, strict_int
from ringledger.operators import messages
from ringledger.plans.ticket_load import InterruptedLoad, run_backfill, run_ticket_load
from ringledger.plans.warehouse import Warehouse
from tests.builders import call_centre, line, new_folder
from tests.test_messages import  topic
from tests.test_ticket_load import F1, F2, FIRST, LOAD1, LOAD2, M2, SECOND


def test_a_load_may_end_after_a_later_one_of_another_source(spark):
    tables, root = call_centre(spark, FIRST + SECOND), new_folder()
    run_ticket_load(spark, tables, root, "run-1", LOAD1, clock=lambda: LOAD1, only_files=[F1])
    with pytest.raises(InterruptedLoad):
        run_ticket_load(spark, tables, root, "run-2", LOAD2, clock=lambda: LOAD2, interrupt_after="audit_open")
    wh = Warehouse(spark, tables, root)
    # Another source's load opens later and is done first.
    other = wh.load_runs().where("dag_id = 'run-1'").first().asDict()
    wh.write_event(other | {"data_load_id": 9, "dag_id": "documents", "source_id": 1, "upsert_count": 0, "highest_file_id": None})
    result = run_ticket_load(spark, tables, root, "run-2", LOAD2, clock=lambda: LOAD2)
    assert (result.status, result.data_load_id) == ("SUCCESS", 2)
    rows = wh.facts().collect()
    assert len(rows) == len({r.csd_id for r in rows}) == 7 and sum(r.active_flag for r in rows) == 5


def test_an_unchanged_delivery_can_be_backfilled(spark):
    root = new_folder()
    run_ticket_load(spark, call_centre(spark, FIRST), root, "run-1", LOAD1, clock=lambda: LOAD1)
    again = [line(F2, 1, "1", M2), line(F2, 2, "TKT-1", M2)]
    tables = call_centre(spark, FIRST + again)
    (step,) = run_backfill(spark, tables, root)
    assert step.metrics["duplicate_count"] == 1 and step.metrics["upsert_count"] == 0
    wh = Warehouse(spark, tables, root)
    assert wh.facts().count() == 4
    rejects = spark.read.parquet(f"{root}/ticket_rejects").where(F.col("load") == step.data_load_id).collect()
    assert [r.raw_identifier for r in rejects] == ["TKT-1"]
    later = run_ticket_load(spark, call_centre(spark, FIRST + again + SECOND[3:]), root, "run-3", LOAD2, clock=lambda: LOAD2)
    assert later.status == "SUCCESS" and wh.facts().count() == 6


def test_well_formed_messages_are_accepted_and_others_named(spark):
    # Made-up messages; the keys stand in all of them.
    one = "<RECORD><SERIAL_NUMBER>1</SERIAL_NUMBER><SUPPORT_IDENTIFIER>2</SUPPORT_IDENTIFIER></RECORD>"
    good = [one, f"<!-- a > b --> {one}", f"{one}<!-- </RECORD><RECORD> -->", one.replace("</RECORD>", "</RECORD >"),
            f'<?xml version="1.0"?>\n{one}\n']
    bad = [one + one, one + "<OTHER/>", one[:-3], "text", None, f"<X>{one}</X>"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "offset long, text string").select(
        F.col("text").cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("timestamp"))
    assert sorted(r.offset for r in messages.key_extract(df).where("archive_id = 1").collect()) == list(range(len(good)))
    reasons = {r.offset: r.reason for r in messages.reject_quarantine(df).collect()}
    assert reasons == {len(good) + i: "malformed" for i in range(len(bad))}


def test_numbers_and_times_are_read_strictly(spark):
    values = ["119.9999999", "-5.9", "12", "12\n", "3000000000", "1.", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").coalesce(1).select(lenient_int("v"), strict_int("v")).collect()
    assert [tuple(r) for r in rows] == [(119, None), (-5, None), (12, 12), (None, None), (None, None), (None, None), (None, None)]
    times = spark.createDataFrame([("01152025093000",), ("01152025093000\n",)], "v string").coalesce(1)
    assert [r[0] for r in times.select(parse_fixed_timestamp("v", "MMddyyyyHHmmss")).collect()] == [dt.datetime(2025, 1, 15, 9, 30), None]
