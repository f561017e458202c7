"""Delivery files, documents, synthesis and approximate reports checked against exact versions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ringledger.operators import cross_feed, documents, keys, kpis, synth, tickets
from ringledger.plans import feed_reports, ticket_reports, warehouse_reports
from ringledger.sources.documents import read_collection
from ringledger.sources.ticket_files import list_deliveries, scan_deliveries, write_deliveries
from tests.builders import LINES_DDL, new_folder
from tests.conftest import data_dir, normalized

M = dt.datetime(2025, 1, 1)


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up delivery lines with blanks, quotes, pipes, Unicode and empty fields.
    odd = ["  LEADING", "TRAILING  ", 'SAYS "HI"', "A|B", "CAFÉ", "", None, "x" * 5000]
    rows = []
    for i, v in enumerate(odd, start=1):
        rows.append(("3_TELVANA_Data_20250101_000000.csv", i * 10, M, str(i), v, "AG", "01012025000000",
                     "COMPLETED", "CALL", v, "1", "2", "RESOLVED", "1", "SELF-HELP OPTION", "GOOD"))
    lines = spark.createDataFrame(rows, LINES_DDL)
    folder = new_folder() + "/out"
    write_deliveries(lines, folder)
    back = scan_deliveries(spark, folder, "TELVANA").orderBy("row_pos").collect()
    assert [r.row_pos for r in back] == list(range(1, len(odd) + 1))
    assert [r.support_category for r in back] == [v if v != "" else None for v in odd]
    assert [r.type_of_customer for r in back] == [v if v != "" else None for v in odd]
    # The delivery is one file of its own name and time.
    name, path = rows[0][0], f"{folder}/{rows[0][0]}"
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == [name] and os.path.isfile(path)
    assert [r.modified for r in list_deliveries(spark, folder, "TELVANA").collect()] == [M]
    with pytest.raises(FileExistsError):
        write_deliveries(lines, folder)
    # Files at or below a mark are not read.
    assert scan_deliveries(spark, folder, "TELVANA", above_mark=3).count() == 0


def test_copies_of_a_line_are_written_once(spark):
    # Made-up delivery lines.
    rows = [("3_TELVANA_Data_20250101_000000.csv", i, M, str(i), *["X"] * 12) for i in (1, 2)]
    folder = new_folder() + "/out"
    write_deliveries(spark.createDataFrame(rows + rows, LINES_DDL), folder)
    back = scan_deliveries(spark, folder, "TELVANA")
    assert sorted((r.row_pos, r.ticket_identifier) for r in back.collect()) == [(1, "1"), (2, "2")]


def test_ticket_clean_rules(spark):
    rows = [("1_TELVANA_Data_x.csv", 1, M, "12", "A", "B", "02302025093000", "C", "D", "E", "120.0", "-5",
             "F", "1.0", "G", " GOOD"),
            ("1_TELVANA_Data_x.csv", 2, M, "TKT-1", "A", "B", "2025-01-15 09:30:00", "C", "D", "E", "??", "7",
             "F", "Y", "G", "BEST")]
    cleaned = tickets.clean_tickets(tickets.ticket_file_scan(spark.createDataFrame(rows, LINES_DDL), "TELVANA"))
    a, b = sorted(cleaned.collect(), key=lambda r: r.row_pos)
    assert (a.ticket_identifier, a.duration, a.work_time, a.resolved_in_first_contact, a.rating,
            a.interaction_date, a.customer_rating) == (12, 120, -5, 1, None, None, None)
    assert (b.ticket_identifier, b.duration, b.resolved_in_first_contact, b.customer_rating) == (None, None, None, 5)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 1000).withColumn("g", F.col("id") % 3)
    for parts in (1, 7):
        out = keys.assign_dense_ids(df.repartition(parts), 500, "k", group="g").collect()
        assert sorted(r.k for r in out) == list(range(501, 1501))
        by_group = {}
        for r in out:
            by_group.setdefault(r.g, []).append(r.k)
        assert max(by_group[0]) < min(by_group[1]) and max(by_group[1]) < min(by_group[2])


def test_synthesis_is_deterministic_and_rates_hold(spark):
    def make(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        out = synth.synthesize_ticket_lines(spark, 100_000, 7, "2026-01-01 00:00:00", 1000,
                                            ["BILLING", "ROAMING"], ["ADA"], ["NEW", "OLD"])
        return out
    a = make(3)
    b = make(11)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    total = a.count()
    revisions = total - 100_000
    assert abs(revisions / 100_000 - 0.25) < 0.01
    new_lines = a.where(F.col("line_key") % 2 == 0)
    nulls = new_lines.where(F.greatest(*[F.col(c).isNull().cast("int") for c in tickets.TICKET_ATTRIBUTES]) == 1).count()
    assert abs(nulls / 100_000 - 0.1) < 0.01
    rev = a.where(F.col("line_key") % 2 == 1)
    assert rev.where(F.greatest(*[F.col(c).isNull().cast("int") for c in tickets.TICKET_ATTRIBUTES]) == 1).count() == 0
    bad = rev.where(F.col("ticket_identifier").cast("long") > F.col("line_key") / 2 + 1000)
    assert bad.count() == 0


def test_document_numbers_follow_in_sequence(spark):
    docs = synth.synthesize_documents(spark, 5000, 3, "2026-01-01 00:00:00", 100, 50, ["A"], ["B"], ["C"])
    serials = sorted(r.serial_number for r in docs.collect())
    assert serials == list(range(101, 101 + len(serials)))
    msgs = synth.synthesize_messages(spark, 5000, 3, "2026-01-01 00:00:00", 100, 50, ["A"], ["B"], ["C"])
    serials = sorted(r.serial_number for r in msgs.collect())
    assert serials == list(range(101, 101 + len(serials)))


def test_collection_upsert_law_and_scan(spark):
    tables = data_dir("odd")
    writes = spark.read.parquet(f"{tables}/contact_documents.parquet")
    once = documents.apply_writes(writes)
    twice = documents.apply_writes(writes, once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == writes.select("_id").distinct().count()
    folder = new_folder() + "/c"
    documents.write_collection(once, folder)
    assert sorted(read_collection(spark, folder).collect()) == sorted(once.collect())


def test_document_scan_nulls_wrong_types(spark):
    folder = new_folder()
    # Made-up documents: one with a wrong type and one with a missing field and an unknown field.
    with open(f"{folder}/docs.json", "w") as fh:
        fh.write(json.dumps({"_id": "1-1", "serial_number": 1, "record_id": 1, "rating": "ten"}) + "\n")
        fh.write(json.dumps({"_id": "2-1", "serial_number": 2, "extra": True}) + "\n")
        fh.write(json.dumps({"_id": 31, "record_id": "3", "rating": 2.5}) + "\n")
    rows = sorted(read_collection(spark, folder, ["_id", "record_id", "rating"]).collect(), key=str)
    assert [tuple(r) for r in rows] == [("1-1", 1, None), ("2-1", None, None), (None, None, None)]


def test_approximate_reports_within_bounds(spark):
    tables = data_dir("sf0.01")
    approx = {r.call_day: r.approx_tickets for r in feed_reports.distinct_tickets_daily_approx(spark, tables).collect()}
    cleaned = tickets.clean_tickets(tickets.ticket_file_scan(spark.read.parquet(f"{tables}/ticket_lines.parquet"),
                                                             "TELVANA")).where("ticket_identifier is not null")
    exact = {r.d: r.n for r in cleaned.groupBy(F.to_date("interaction_date").alias("d"))
             .agg(F.count_distinct("ticket_identifier").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    q = warehouse_reports.handle_time_quantiles_approx(spark, tables).collect()
    facts = spark.read.parquet(f"{tables}/interaction_versions.parquet")
    current = kpis._valid_current(facts).where("is_valid_data = 1 and handle_time is not null")
    groups = {}
    for r in current.select("support_area_id", "handle_time").collect():
        groups.setdefault(r.support_area_id, []).append(r.handle_time)
    for r in q:
        values = sorted(groups[r.support_area_id])
        n = len(values)
        assert r.contacts == n
        for quantile, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_constraint_violations_on_broken_tables(spark):
    tables = data_dir("odd")
    found = feed_reports.constraint_violations(spark, tables)
    rules = {(r.table_name, r.rule) for r in found.collect()}
    facts = spark.read.parquet(f"{tables}/interaction_versions.parquet")
    repeated = facts.groupBy("csd_id").count().where("count > 1 or csd_id is null").count()
    assert (("interaction_versions", "pk") in rules) == (repeated > 0)


def test_inventory_next_number_is_max_plus_one(spark):
    tables = data_dir("sf0.01")
    inv = ticket_reports.ticket_file_inventory(spark, tables).first()
    assert inv.next_file_number == inv.max_file_number + 1
    files = ticket_reports.new_ticket_files(spark, tables).collect()
    assert [r.load_order for r in sorted(files, key=lambda r: (r.file_number, r.file_name))] == \
        list(range(1, len(files) + 1))


def test_files_at_or_below_mark_are_never_opened(spark):
    import os
    folder = new_folder()
    os.makedirs(f"{folder}/5_TELVANA_Data_x.csv")
    os.makedirs(f"{folder}/3_TELVANA_Data_x.csv")
    with open(f"{folder}/5_TELVANA_Data_x.csv/part-0.csv", "w") as fh:
        fh.write('"TICKET_IDENTIFIER"|"SUPPORT_CATEGORY"\n"1"|"A"\n')
    # Made-up corrupt part: reading it would fail, so a passing scan proves it was pruned unread.
    with open(f"{folder}/3_TELVANA_Data_x.csv/part-0.csv.gz", "w") as fh:
        fh.write("not a gzip stream")
    rows = scan_deliveries(spark, folder, "TELVANA", above_mark=4).collect()
    assert [(r.file_name, r.ticket_identifier) for r in rows] == [("5_TELVANA_Data_x.csv", "1")]


def test_results_do_not_depend_on_partition_count(spark):
    tables = data_dir("odd")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append((normalized(ticket_reports.ticket_dedup_latest(spark, tables).collect()),
                        ticket_reports.load_metrics(spark, tables).collect(),
                        normalized(feed_reports.out_of_order_messages(spark, tables).collect()),
                        normalized(warehouse_reports.agent_kpis(spark, tables).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_document_and_message_rates(spark):
    n = 100_000
    docs = synth.synthesize_documents(spark, n, 11, "2026-01-01 00:00:00", 0, 0, ["A"], ["B"], ["C"])
    total = docs.count()
    assert abs((total - n) / n - 0.25) < 0.01
    nulls = docs.where(F.greatest(*[F.col(c).isNull().cast("int") for c in synth.DOCUMENT_NULLABLE]) == 1).count()
    assert abs(nulls / n - 0.1) < 0.01
    msgs = synth.synthesize_messages(spark, n, 11, "2026-01-01 00:00:00", 0, 0, ["A"], ["B"], ["C"])
    assert abs((msgs.count() - n) / n - 0.25) < 0.01
    empty = msgs.where(F.col("serial_number") <= n).where(F.col("message").contains(" />")).count()
    assert abs(empty / n - 0.1) < 0.01
    assert msgs.where(F.col("serial_number") > n).where(F.col("message").contains(" />")).count() == 0


def test_no_task_makes_a_large_share_of_the_new_records(spark):
    n = 3 * synth.PREFIX_BLOCK // 10
    for make in (synth.synthesize_documents, synth.synthesize_messages):
        made = make(spark, n, 5, "2026-01-01 00:00:00", 0, 0, ["A"], ["B"], ["C"])
        sizes = [r["count"] for r in made.select("serial_number").groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) > n and max(sizes) < n / 2


def test_contact_counts_read_few_ticket_fields(spark):
    """A made-up delivery: of each ticket's last line, only what the counts need is read and compared."""
    lines = spark.createDataFrame([("1_TELVANA_Data_x.csv", 1, "7", "01022025101112", "A"), ("2_TELVANA_Data_x.csv", 1, "7", "02022025101112", "B"),
                                   ("2_TELVANA_Data_x.csv", 2, "x", None, "C")],
                                  "file_name string, row_pos bigint, ticket_identifier string, date_of_call string, agent_name string")
    got = cross_feed.ticket_records(lines, "TELVANA", 3).collect()
    assert [tuple(r) for r in got] == [(3, dt.date(2025, 2, 2), "B")]


def test_agents_of_messages_are_read_with_their_keys(spark):
    """One pass over each message finds its keys and its agent. The messages are made up."""
    values = [(f"<RECORD><SERIAL_NUMBER>{n}</SERIAL_NUMBER><SUPPORT_IDENTIFIER>7</SUPPORT_IDENTIFIER>{agent}</RECORD>".encode(), "t", 0, n, M)
              for n, agent in enumerate(["<AGENT_CODE>OLD</AGENT_CODE>", "<AGENT_CODE>A&amp;B</AGENT_CODE>"], start=1)]
    topic = spark.createDataFrame(values, "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    records = cross_feed.message_records(topic, 2)
    assert [tuple(r) for r in records.collect()] == [(2, None, "A&B")]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_xml") == 1
