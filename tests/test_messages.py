"""XML message keys, rejects, the monotonic rule and the archive stream with restarts."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from ringledger.operators import messages
from ringledger.schemas import TOPIC_SCHEMA

T = dt.datetime(2025, 7, 1)


def record(serial, ident, extra="<CONTACT_REGARDING>X</CONTACT_REGARDING>"):
    def element(name, value):
        if value is None:
            return ""
        return f"<{name} />" if value == "" else f"<{name}>{value}</{name}>"
    return f"<RECORD>{element('SERIAL_NUMBER', serial)}{element('SUPPORT_IDENTIFIER', ident)}{extra}</RECORD>"


def topic(spark, payloads, partition=0, start_offset=0, seconds=None):
    rows = []
    for i, p in enumerate(payloads):
        ts = T + dt.timedelta(seconds=(seconds[i] if seconds else i))
        rows.append((p.encode("utf-8"), "t", partition, start_offset + i, ts))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


CASES = [
    record("1", "7"),
    record("2", ""),
    record("", "7"),
    record("3", None),
    record("x4", "7"),
    "<RECORD><SERIAL_NUMBER>213",
    record("5", "8", "<CONTACT_REGARDING>O'NEIL &amp; SONS</CONTACT_REGARDING>"),
    "<OTHER><SERIAL_NUMBER>6</SERIAL_NUMBER><SUPPORT_IDENTIFIER>9</SUPPORT_IDENTIFIER></OTHER>",
    record("7", "9") + "junk",
]


def test_key_extraction_cases(spark):
    keyed = messages.key_extract(topic(spark, CASES)).orderBy("offset").collect()
    got = [(r.archive_id, r.stream_record_id) for r in keyed]
    assert got == [(1, 7), (2, 0), (0, 7), (None, None), (None, None), (None, None), (5, 8),
                   (None, None), (None, None)]
    assert keyed[6].streaming_data == CASES[6]
    reasons = {r.offset: r.reason for r in messages.reject_quarantine(topic(spark, CASES)).collect()}
    assert reasons == {3: "missing_element", 4: "not_integer", 5: "malformed", 7: "malformed", 8: "malformed"}


def test_repeated_rows_are_one_message(spark):
    df = topic(spark, [record("1", "7")] * 1)
    assert messages.key_extract(df.unionByName(df)).count() == 1


def test_monotonic_example(spark):
    serials = ["2", "3", "5", "4", "5", "6"]
    keyed = messages.archivable(topic(spark, [record(s, "1") for s in serials])).select(
        "partition", "offset", "archive_id", "stream_record_id")
    accepted = [r.archive_id for r in messages.monotonic_filter(keyed, mark=2).orderBy("offset").collect()]
    assert accepted == [3, 5, 6]


def test_running_max_blocks_agree_with_plain_window(spark):
    serials = [5, 1, 9, 3, 9, 12, 2, 15, 15, 4]
    df = spark.createDataFrame([(0, i, s) for i, s in enumerate(serials)], "partition int, offset long, archive_id long")
    blocked = messages.max_seen_before(df, "partition", "offset", "archive_id", block_size=3)
    got = [r.max_seen for r in blocked.orderBy("offset").collect()]
    want = [None] + [max(serials[:i]) for i in range(1, len(serials))]
    assert got == want


def test_export_reads_back_to_same_keys(spark):
    df = topic(spark, [record("1", "7"), record("", "8", "<CONTACT_REGARDING>A &amp; B</CONTACT_REGARDING>")])
    archive = messages.archive_from(messages.archivable(df))
    exported = messages.export_messages(archive)
    back = exported.select(F.col("message").cast("binary").alias("value"), F.lit("t").alias("topic"),
                           F.lit(0).alias("partition"), F.col("archive_id").alias("offset"),
                           F.lit(T).cast("timestamp_ntz").alias("timestamp"))
    keys = sorted((r.archive_id, r.stream_record_id) for r in messages.key_extract(back).collect())
    assert keys == [(0, 8), (1, 7)]
    flat = messages.flatten_records(back).where("archive_id = 0").first()
    assert flat.contact_regarding == "A & B" and flat.agent_code is None


def _write_topic(spark, folder, batches):
    for i, payloads in enumerate(batches):
        topic(spark, payloads, start_offset=i * 100, seconds=[i * 100 + j for j in range(len(payloads))]) \
            .coalesce(1).write.parquet(f"{folder}/part{i}")


def test_order_checks_shuffle_no_payload(spark):
    """Made-up messages with long texts: what is compared are numbers, so only numbers go between tasks."""
    sent = topic(spark, [record("2", "7"), record("1", "7"), record("3", "")])
    late = messages.out_of_order(sent.unionByName(sent))
    assert [(r.offset, r.archive_id, r.max_seen) for r in late.collect()] == [(1, 1, 2)]
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    distinct = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert distinct and not any("value#" in line or "payload#" in line for line in distinct)
