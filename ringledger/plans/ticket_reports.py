"""Ticket feed queries over a folder of warehouse tables: scans, file reports, load preview steps.

Each function takes (spark, tables) where ``tables`` is the folder holding the ``<name>.parquet``
tables, and returns a DataFrame. Parameters have defaults so each can run as a scheduled report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import dimensions, keys, loading, tickets
from ringledger.operators.history import close_versions
from ringledger.plans.ticket_load import TicketFeed, plan_batch, source_mark
from ringledger.sources.tables import read_table

FEED = TicketFeed()


def _lines(spark, tables):
    return read_table(spark, tables, "ticket_lines")


def _source_id(spark, tables, feed=FEED):
    return dimensions.source_id_of(read_table(spark, tables, "feed_sources"), feed.source_name)


def _mark(spark, tables, feed=FEED):
    return source_mark(read_table(spark, tables, "feed_sources"), feed.source_name)


def batch_for(spark: SparkSession, tables: str, feed: TicketFeed = FEED):
    """The planned steps of the next load against the stored tables."""
    return plan_batch(_lines(spark, tables), read_table(spark, tables, "interaction_versions"),
                      read_table(spark, tables, "support_areas"), read_table(spark, tables, "customer_types"),
                      read_table(spark, tables, "agents"), feed, _source_id(spark, tables, feed),
                      _mark(spark, tables, feed))


def ticket_file_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivery file's distinct lines typed as the loader reads them: integer ticket id (NULL when
    not a 32-bit integer), twelve raw text fields, file number and position.
    """
    return tickets.ticket_file_scan(_lines(spark, tables), FEED.source_name)


def new_ticket_files(spark: SparkSession, tables: str) -> DataFrame:
    """The delivery files the next load takes: numbered above the source's mark, in load order (by number,
    then name), with their distinct line counts.
    """
    return tickets.new_ticket_files(_lines(spark, tables), FEED.source_name, _mark(spark, tables))


def ticket_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """The delivery folder summary: file count, newest delivery, and the next free file number (maximum
    plus one, never a count).
    """
    return tickets.ticket_file_inventory(_lines(spark, tables), FEED.source_name)


def skipped_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every file the next load will not read and why (not a delivery name, or at/below the mark), flagging
    late re-uploads.
    """
    return tickets.skipped_file_report(_lines(spark, tables), FEED.source_name, _mark(spark, tables))


def duplicate_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery files that re-send a lower-numbered file's exact content under a new number."""
    return tickets.duplicate_file_report(_lines(spark, tables), FEED.source_name)


def ticket_reject_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of new files whose ticket id is missing or not an integer: the load's rejects, kept for
    inspection.
    """
    return batch_for(spark, tables).rejects


def ticket_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivery line cleaned: lenient integer casts, rating kept only when one of its five words,
    call time parsed, rating scored.
    """
    return tickets.clean_tickets(tickets.ticket_file_scan(_lines(spark, tables), FEED.source_name))


def ticket_dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    """One cleaned line per ticket id across the new files: the last to arrive."""
    return batch_for(spark, tables).deduped.drop("source_system_identifier")


def ticket_row_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Each deduplicated ticket's business key and the change-detection hash of its cleaned feed values."""
    return batch_for(spark, tables).hashed.select("ticket_identifier", "source_system_identifier",
                                                  "source_hash_key")


def dimension_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery line's agent code, support area and customer type resolved to the source's active
    dimension ids.
    """
    scan = tickets.ticket_file_scan(_lines(spark, tables), FEED.source_name)
    lookups = dimensions.ticket_lookups(read_table(spark, tables, "support_areas"),
                                        read_table(spark, tables, "customer_types"),
                                        read_table(spark, tables, "agents"), _source_id(spark, tables))
    return dimensions.resolve_names(scan, lookups).select(
        "file_name", "row_pos", "agent_id", "support_area_id", "customer_type_id")


def change_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Each deduplicated ticket compared with its newest active version: INSERT, UPDATE or DUPLICATE."""
    return batch_for(spark, tables).routed.select(
        "source_system_identifier", "source_hash_key", "historic_csd_id", "historic_hash", "router_group")


def conformed_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The changed tickets of the next load as fact rows with dimension ids, parsed dates, scored ratings
    and a validity flag.
    """
    return loading.changed_facts(batch_for(spark, tables).conformed_all)


def load_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """One row of counts for the next load: batch, inserts, updates, duplicates, upserts, valid, invalid
    and the valid percentage.
    """
    return loading.load_metrics(batch_for(spark, tables).conformed_all)


def dimension_miss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Names sent in new lines that find no active dimension row of the source, and whether another source
    or an inactive row knows them.
    """
    feed_lines = batch_for(spark, tables).feed_lines
    return dimensions.dimension_miss_report(
        feed_lines, read_table(spark, tables, "support_areas"), read_table(spark, tables, "customer_types"),
        read_table(spark, tables, "agents"), _source_id(spark, tables))


def active_history_scan(spark: SparkSession, tables: str, source_id: int = 3) -> DataFrame:
    """The active fact versions of one source with only the columns change detection needs."""
    return loading.active_history(read_table(spark, tables, "interaction_versions"), source_id)


DEFAULT_LOAD_TIME = "2026-01-01 00:00:00"


def scd2_close_versions(spark: SparkSession, tables: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The fact versions the next load's updates supersede, closed at the load time."""
    batch = batch_for(spark, tables)
    return close_versions(batch.routed, read_table(spark, tables, "interaction_versions"),
                          _source_id(spark, tables), load_time)


def update_field_changes(spark: SparkSession, tables: str) -> DataFrame:
    """For each ticket the next load updates, the conformed attributes that differ from its current
    version.
    """
    from ringledger.operators.history import update_field_changes as changes
    return changes(loading.changed_facts(batch_for(spark, tables).conformed_all),
                   read_table(spark, tables, "interaction_versions"))


def surrogate_key_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """The next load's new fact versions numbered above every existing csd_id, densely and independent of
    partitioning.
    """
    facts = read_table(spark, tables, "interaction_versions")
    top = facts.agg(F.coalesce(F.max("csd_id"), F.lit(0)).alias("m")).first()["m"]
    changed = loading.changed_facts(batch_for(spark, tables).conformed_all)
    return keys.assign_dense_ids(changed.select("source_system_identifier"), int(top), "csd_id") \
        .select("source_system_identifier", "csd_id")


def ticket_csv_export(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write each delivery's distinct lines back out as quoted pipe-delimited CSV and read them back."""
    from ringledger.session import scratch_path
    from ringledger.sources.ticket_files import scan_deliveries, write_deliveries
    feed = tickets.feed_file_lines(_lines(spark, tables), FEED.source_name)
    folder = folder or scratch_path(spark, "deliveries")
    write_deliveries(feed, folder)
    back = scan_deliveries(spark, folder, FEED.source_name)
    return back.select("file_name", F.col("row_pos").alias("line_no"), *tickets.TICKET_FIELDS)


def active_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Active (id, name) pairs of every dimension and source, as the lookups use them."""
    return dimensions.active_dimensions(read_table(spark, tables, "support_areas"),
                                        read_table(spark, tables, "customer_types"),
                                        read_table(spark, tables, "agents"))


def source_resolution(spark: SparkSession, tables: str, name: str = FEED.source_name) -> DataFrame:
    """The active source of that name; an error when there is none, never an empty result."""
    sources = read_table(spark, tables, "feed_sources")
    dimensions.source_id_of(sources, name)
    return dimensions.resolve_source(sources, name)


def allowed_values(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct category, agent code and customer type values each source may emit."""
    return dimensions.allowed_values(read_table(spark, tables, "feed_sources"),
                                     read_table(spark, tables, "support_areas"),
                                     read_table(spark, tables, "customer_types"),
                                     read_table(spark, tables, "agents"))
