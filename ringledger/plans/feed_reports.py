"""Queries over the message topic, the document collection and all three feeds together.

Each function takes (spark, tables) where ``tables`` is the folder of ``<name>.parquet`` tables.
The archive used by the reports is computed in batch with the same rule the streaming job
applies (one row per serial, the latest message winning), which gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import cross_feed, descriptions, dimensions, documents, messages, quality, tickets
from ringledger.session import scratch_path
from ringledger.sources.documents import read_collection
from ringledger.sources.storage import is_file
from ringledger.sources.tables import read_published, read_table, table_path
from ringledger.sources.topic import publish, read_topic
from ringledger.streaming import archive as stream
from ringledger.streaming.fact_history import read_fact_history, start_fact_history
from ringledger.streaming.monitor import start_monitor

TICKET_SOURCE, TICKET_SOURCE_ID = "TELVANA", 3
DOCUMENT_SOURCE_ID = 1
MESSAGE_SOURCE, MESSAGE_SOURCE_ID = "KESTREL", 2


def _messages(spark, tables):
    return read_table(spark, tables, "xml_messages")


def _archive(spark, tables):
    return messages.archive_from(messages.archivable(_messages(spark, tables)))


def _collection(spark, tables):
    return documents.apply_writes(read_table(spark, tables, "contact_documents"))


def _lines(spark, tables):
    return read_table(spark, tables, "ticket_lines")


# -- messages ----------------------------------------------------------------------------
def xml_key_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Each topic message's serial number and support identifier as integers, with the payload."""
    return messages.key_extract(_messages(spark, tables))


def xml_reject_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages the archive drops, with the reason (malformed, missing element, not an integer)."""
    return messages.reject_quarantine(_messages(spark, tables))


def xml_record_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Each archivable message flattened into typed columns."""
    return messages.flatten_records(_messages(spark, tables))


def out_of_order_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose serial is at or below one already seen earlier in the same partition."""
    return messages.out_of_order(_messages(spark, tables))


def repeated_serial_report(spark: SparkSession, tables: str) -> DataFrame:
    """Serials delivered more than once and whether the copies carry the same payload."""
    return messages.repeated_serials(_messages(spark, tables))


def stream_monotonic_filter(spark: SparkSession, tables: str, mark: int = 0) -> DataFrame:
    """Messages accepted by the monotonic serial rule, per partition in offset order."""
    keyed = messages.archivable_keys(_messages(spark, tables)).select(
        "partition", "offset", "archive_id", "stream_record_id")
    return messages.monotonic_filter(keyed, mark)


def archive_latest_revision(spark: SparkSession, tables: str) -> DataFrame:
    """The archive's latest revision of each support identifier."""
    return messages.archive_latest_revision(_archive(spark, tables))


def xml_message_export(spark: SparkSession, tables: str, topic: str = "kestrel-interactions",
                       folder: str | None = None) -> DataFrame:
    """Rebuild archived records as RECORD messages and publish them to a topic folder."""
    exported = messages.export_messages(_archive(spark, tables))
    folder = folder or scratch_path(spark, "topic")
    publish(exported.select(F.col("message").cast("binary").alias("value"), F.lit(topic).alias("topic"),
                            F.lit(0).alias("partition"), F.col("archive_id").alias("offset"),
                            F.current_timestamp().cast("timestamp_ntz").alias("timestamp")), folder)
    return read_topic(spark, folder).select(F.col("offset").alias("archive_id"), F.col("value").cast("string").alias("message"))


def _topic_source(spark: SparkSession, tables: str) -> tuple[str, str | None]:
    path = table_path(tables, "xml_messages")
    if is_file(spark, path):
        return tables, "xml_messages.parquet"
    return path, None


def _run_archive(spark: SparkSession, tables: str, monotonic: bool, interrupt_after_batch=None,
                 root: str | None = None) -> str:
    root = root or scratch_path(spark, "archive")
    source, glob = _topic_source(spark, tables)
    query = stream.start_archive_stream(spark, source, f"{root}/archive", f"{root}/checkpoint",
                                        file_glob=glob, monotonic=monotonic, available_now=True,
                                        interrupt_after_batch=interrupt_after_batch)
    query.awaitTermination()
    return root


def stream_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """The archive stream run over the whole topic; returns the archive."""
    root = _run_archive(spark, tables, monotonic=False)
    return stream.read_archive(spark, f"{root}/archive")


def live_message_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly totals of the topic after the monitoring stream has read all of it."""
    root = scratch_path(spark, "monitor")
    source, glob = _topic_source(spark, tables)
    options = {"pathGlobFilter": glob} if glob else {}
    start_monitor(spark, source, f"{root}/hours", f"{root}/checkpoint", options=options, available_now=True).awaitTermination()
    return read_published(spark, f"{root}/hours")


def live_fact_history(spark: SparkSession, tables: str) -> DataFrame:
    """The message feed's versions after the stream that keeps them has read the whole topic."""
    root = scratch_path(spark, "history")
    source, glob = _topic_source(spark, tables)
    dims = [read_table(spark, tables, table) for table in ("support_areas", "customer_types", "agents")]
    start_fact_history(spark, source, f"{root}/facts", f"{root}/checkpoint", MESSAGE_SOURCE, MESSAGE_SOURCE_ID,
                       dimensions.ticket_lookups(*dims, MESSAGE_SOURCE_ID), options={"pathGlobFilter": glob} if glob else {},
                       available_now=True).awaitTermination()
    return read_fact_history(spark, f"{root}/facts")


def stream_archive_monotonic_job(spark: SparkSession, tables: str) -> DataFrame:
    """The monotonic variant of the archive stream; returns the archive."""
    root = _run_archive(spark, tables, monotonic=True)
    return stream.read_archive(spark, f"{root}/archive")


def stream_archive_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Recovery drill: crash after the first batch's write, before its commit, then restart."""
    root = scratch_path(spark, "archive")
    try:
        _run_archive(spark, tables, monotonic=False, interrupt_after_batch=0, root=root)
    except StreamingQueryException:
        pass
    _run_archive(spark, tables, monotonic=False, root=root)
    return stream.read_archive(spark, f"{root}/archive")


def archive_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Run the archive stream, fold its micro-batch log into a snapshot, and read the archive back.

    The result equals the stream's archive; later reads scan one snapshot instead of every batch.
    """
    root = _run_archive(spark, tables, monotonic=False)
    stream.compact_archive(spark, f"{root}/archive")
    return stream.read_archive(spark, f"{root}/archive")


# -- documents ---------------------------------------------------------------------------
def document_collection_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The document collection after applying every recorded write (last write wins), exported as JSON and
    read back.
    """
    path = scratch_path(spark, "collection")
    documents.write_collection(_collection(spark, tables), path)
    return read_collection(spark, path)


def document_scan(spark: SparkSession, tables: str, fields: list[str] | None = None) -> DataFrame:
    """The exported collection read with an explicit schema and a field projection."""
    return document_collection_upsert(spark, tables).select(*(fields or documents.DOCUMENT_COLUMNS))


def document_top_marks(spark: SparkSession, tables: str) -> DataFrame:
    """The highest serial number and record id, the marks new documents continue from."""
    return documents.top_marks(read_table(spark, tables, "contact_documents", ["serial_number", "record_id"]))


def document_latest_revision(spark: SparkSession, tables: str) -> DataFrame:
    """The latest revision (highest serial) of each interaction in the collection."""
    return documents.latest_revision(_collection(spark, tables))


# -- all feeds ---------------------------------------------------------------------------
def _records(spark, tables):
    t = cross_feed.ticket_records(_lines(spark, tables), TICKET_SOURCE, TICKET_SOURCE_ID)
    d = cross_feed.document_records(_collection(spark, tables), DOCUMENT_SOURCE_ID)
    m = cross_feed.message_records(_messages(spark, tables), MESSAGE_SOURCE_ID)
    return t.unionByName(d).unionByName(m)


def cross_feed_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-revision interactions per contact day for the three feeds side by side."""
    return cross_feed.daily_volume(_records(spark, tables))


def agent_activity_across_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-revision interactions per agent code and feed, flagging codes unknown to the source."""
    return cross_feed.agent_activity(_records(spark, tables), read_table(spark, tables, "agents"))


def revision_rate_by_feed(spark: SparkSession, tables: str) -> DataFrame:
    """How often each feed revises its records."""
    scan = tickets.ticket_file_scan(_lines(spark, tables), TICKET_SOURCE)
    return quality.revision_rate_by_feed(scan, _collection(spark, tables), _archive(spark, tables))


def field_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per field of each raw feed."""
    feed_lines = tickets.feed_file_lines(_lines(spark, tables), TICKET_SOURCE)
    keyed = messages.archivable(_messages(spark, tables))
    return quality.field_null_profile(feed_lines, _collection(spark, tables), keyed)


def high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    """The marks the feeds continue from: highest file number, ticket id and archived serial."""
    scan = tickets.ticket_file_scan(_lines(spark, tables), TICKET_SOURCE)
    return quality.high_water_marks(scan, messages.archivable(_messages(spark, tables)))


def distinct_tickets_daily_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct tickets per call day (HyperLogLog, about 1% error)."""
    scan = tickets.ticket_file_scan(_lines(spark, tables), TICKET_SOURCE)
    return quality.distinct_tickets_daily(tickets.clean_tickets(scan))


def feed_sequence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of file and serial numbers that a feed must have used but that never arrived readable.

    Files of any age count, and messages count only where the archive could take them.
    """
    files = tickets.feed_lines_with_copies(_lines(spark, tables).select("file_name").distinct(), TICKET_SOURCE).select("file_number")
    serials = read_table(spark, tables, "contact_documents", ["serial_number"])
    # Copies don't matter here, so messages are parsed without removing them first.
    keyed = messages.extract_keys(_messages(spark, tables).withColumn("payload", F.col("value").cast("string")))
    parts = [(TICKET_SOURCE_ID, files), (DOCUMENT_SOURCE_ID, serials), (MESSAGE_SOURCE_ID, keyed.where("archive_id <> 0").select("archive_id"))]
    return quality.sequence_gaps(reduce(DataFrame.unionAll, [
        df.select(F.lit(source).cast("bigint").alias("source_id"), F.col(df.columns[0]).cast("bigint").alias("number")) for source, df in parts]))


WAREHOUSE_TABLES = ["feed_sources", "support_areas", "customer_types", "agents", "load_runs",
                    "interaction_versions"]


def constraint_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the warehouse tables breaking key, uniqueness, not-null, length and reference rules."""
    return quality.constraint_violations({t: read_table(spark, tables, t) for t in WAREHOUSE_TABLES})


def described_feed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The data dictionary of the three feeds, read from the metadata that their columns carry."""
    feeds = {"TELVANA": (_lines(spark, tables), descriptions.TICKETS),
             "ORBITA": (read_table(spark, tables, "contact_documents"), descriptions.DOCUMENTS),
             "KESTREL": (xml_record_flatten(spark, tables), descriptions.MESSAGES)}
    return reduce(DataFrame.unionAll, [descriptions.data_dictionary(feed, descriptions.described(*parts)) for feed, parts in feeds.items()])
