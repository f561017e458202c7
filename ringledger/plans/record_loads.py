"""Loading the document and message feeds, or all feeds in one run, into the fact table as type-2 versions.

The same audited load as the ticket feed, with the feed's serial number as the mark: the documents (or
archived messages) with a serial above the mark are reduced to the latest revision per business id, routed
against the active history, conformed with the source's dimensions and written with their closings.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import dimensions, documents, loading, messages, record_feeds
from ringledger.plans.ticket_load import DIMENSION_TABLES, LoadResult, run_load, run_ticket_load
from ringledger.plans.warehouse import Warehouse
from ringledger.session import scratch_path
from ringledger.sources.tables import read_table

DEFAULT_LOAD_TIME = "2026-01-01 00:00:00"


def _load(spark, tables, root, run_id, load_time, source_name, stored: Callable[[], DataFrame], serial: str, records,
          serials: Callable[[], DataFrame] | None = None) -> LoadResult:
    """Load a feed whose rows ``stored`` reads; ``serial`` is their mark and ``records`` makes fact records of them.

    ``serials`` may read the marks alone, where that takes less work.
    """
    def new_mark(mark):
        return (serials or stored)().where(F.col(serial) > mark).agg(F.max(serial)).first()[0]

    def build_batch(facts, source_id, mark):
        routed = loading.route_changes(records(stored(), source_name, mark), facts, source_id)
        lookups = dimensions.ticket_lookups(*map(Warehouse(spark, tables, root).dimension, DIMENSION_TABLES), source_id)
        return loading.conform_records(routed, lookups, source_id), None

    return run_load(spark, tables, root, run_id, load_time, source_name, new_mark, build_batch,
                    clock=lambda: dt.datetime.fromisoformat(load_time))


def load_tickets(spark: SparkSession, tables: str, root: str, run_id: str, load_time: str, source_name: str) -> LoadResult:
    """Load the new delivery files."""
    return run_ticket_load(spark, tables, root, run_id, load_time, clock=lambda: dt.datetime.fromisoformat(load_time))


def load_documents(spark: SparkSession, tables: str, root: str, run_id: str, load_time: str, source_name: str) -> LoadResult:
    """Load the documents above the mark from the collection that the recorded writes leave."""
    return _load(spark, tables, root, run_id, load_time, source_name,
                 lambda: documents.apply_writes(read_table(spark, tables, "contact_documents")), "serial_number", record_feeds.document_records)


def load_messages(spark: SparkSession, tables: str, root: str, run_id: str, load_time: str, source_name: str) -> LoadResult:
    """Load the messages above the mark from the archive of the topic."""
    topic = lambda: read_table(spark, tables, "xml_messages")
    return _load(spark, tables, root, run_id, load_time, source_name,
                 lambda: messages.archive_from(messages.archivable(topic())), "archive_id", record_feeds.message_records,
                 serials=lambda: messages.archivable_keys(topic()))


#: Sources in load order, each with its load.
FEEDS = {"TELVANA": load_tickets, "ORBITA": load_documents, "KESTREL": load_messages}


def run_all_feeds(spark: SparkSession, tables: str, root: str, run_id: str, load_time: str) -> dict[str, LoadResult]:
    """Load every feed into one fact table, one after another, each as the run ``<run_id>__<source>``.

    Each load numbers its versions above all that the earlier ones left, and has its own audit row and mark.
    A feed that can't be loaded ends FAILED and doesn't stop the others; the same ``run_id`` then loads only
    the feeds that have not succeeded.
    """
    results = {}
    for source_name, load in FEEDS.items():
        try:
            results[source_name] = load(spark, tables, root, f"{run_id}__{source_name}", load_time, source_name)
        except Exception:
            logging.getLogger(__name__).exception("the load of %s failed", source_name)
            results[source_name] = LoadResult("FAILED")
    return results


def all_feeds_fact_load(spark: SparkSession, tables: str, run_id: str = "manual__all_feeds",
                        load_time: str = DEFAULT_LOAD_TIME, warehouse_root: str | None = None) -> DataFrame:
    """The fact table after loading the ticket, document and message feeds in one run."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    failed = [name for name, r in run_all_feeds(spark, tables, root, run_id, load_time).items() if r.status == "FAILED"]
    if failed:
        raise RuntimeError(f"run {run_id!r} could not load {', '.join(failed)}; the other feeds are loaded, so run it again")
    return Warehouse(spark, tables, root).facts()


def json_feed_fact_load(spark: SparkSession, tables: str, run_id: str = "manual__json_feed",
                        load_time: str = DEFAULT_LOAD_TIME, source_name: str = "ORBITA",
                        warehouse_root: str | None = None) -> DataFrame:
    """The fact table after loading the document feed."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    load_documents(spark, tables, root, run_id, load_time, source_name)
    return Warehouse(spark, tables, root).facts()


def xml_feed_fact_load(spark: SparkSession, tables: str, run_id: str = "manual__xml_feed",
                       load_time: str = DEFAULT_LOAD_TIME, source_name: str = "KESTREL",
                       warehouse_root: str | None = None) -> DataFrame:
    """The fact table after loading the message feed."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    load_messages(spark, tables, root, run_id, load_time, source_name)
    return Warehouse(spark, tables, root).facts()
