"""Plan checks: no Python evaluation anywhere, lookups broadcast, scans pruned to their columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from ringledger.plans import feed_reports, ticket_reports, warehouse_reports
from tests.conftest import data_dir

BATCH_QUERIES = [
    (ticket_reports, "load_metrics"), (ticket_reports, "conformed_facts"), (ticket_reports, "ticket_clean"),
    (ticket_reports, "duplicate_file_report"), (ticket_reports, "dimension_miss_report"),
    (warehouse_reports, "agent_kpis"), (warehouse_reports, "ticket_version_history"),
    (warehouse_reports, "fact_history_integrity"), (warehouse_reports, "handle_time_quantiles_approx"),
    (feed_reports, "xml_record_flatten"), (feed_reports, "out_of_order_messages"),
    (feed_reports, "cross_feed_daily_volume"), (feed_reports, "constraint_violations"),
    (feed_reports, "field_null_profile"),
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", BATCH_QUERIES)
def test_no_python_evaluation(spark, module, name):
    text = plan_text(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_dimension_lookups_broadcast(spark):
    text = plan_text(ticket_reports.conformed_facts(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") >= 3


def test_kpi_scan_reads_only_needed_columns(spark):
    text = plan_text(warehouse_reports.agent_kpis(spark, data_dir("sf0.01")))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line and "source_hash_key" in line]
    assert not schema_lines


@pytest.mark.parametrize("name", ["archive_latest_revision", "out_of_order_messages"])
def test_filters_do_not_parse_messages_again(spark, name):
    filters = [part for part in plan_text(getattr(feed_reports, name)(spark, data_dir("sf0.001"))).split("\n\n") if ") Filter" in part]
    assert filters and not any("from_xml" in part for part in filters)


def test_published_messages_are_not_built_again(spark):
    assert "from_xml" not in plan_text(feed_reports.xml_message_export(spark, data_dir("sf0.001")))


def test_duplicate_files_are_found_without_shuffling_all_lines_whole(spark):
    text = plan_text(ticket_reports.duplicate_file_report(spark, data_dir("sf0.001")))
    exchanges = [part for part in text.split("\n\n") if ") Exchange" in part and "hashpartitioning(file_name" in part]
    assert exchanges and sum("support_category" in part for part in exchanges) <= 1
