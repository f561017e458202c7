"""Synthetic feed deliveries: a numbered CSV file, a document batch upserted into the collection,
and a batch of RECORD messages published to a topic folder, each continuing from the feed's marks.

Category, agent and customer-type values come from the active dimension rows of the feed's source
(small reference lists, passed into the plan as literals). The default batch size follows the
data: the size of the feed's latest delivery, collection or topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import dimensions, documents, messages, synth, tickets
from ringledger.session import scratch_path
from ringledger.sources.documents import read_collection
from ringledger.sources.tables import read_table
from ringledger.sources.ticket_files import scan_deliveries, write_delivery

DEFAULT_SEED = 42
DEFAULT_CLOCK = "2026-01-01 00:00:00"


def source_values(spark: SparkSession, tables: str, source_name: str) -> dict[str, list[str]]:
    """Allowed category, agent and customer-type values of a source (a few hundred at most)."""
    rows = dimensions.allowed_values(read_table(spark, tables, "feed_sources"),
                                     read_table(spark, tables, "support_areas"),
                                     read_table(spark, tables, "customer_types"),
                                     read_table(spark, tables, "agents"), source_name).collect()
    out = {"support_area": [], "agent": [], "customer_type": []}
    for r in rows:
        out[r["dimension"]].append(r["value"])
    return {k: sorted(v) for k, v in out.items()}


def _stamp(clock: str) -> str:
    return clock.replace("-", "").replace(":", "").replace(" ", "_")[:15]


def csv_feed_synthesis(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED,
                       clock: str = DEFAULT_CLOCK, source_name: str = "TELVANA",
                       folder: str | None = None) -> DataFrame:
    lines = read_table(spark, tables, "ticket_lines")
    scan = tickets.ticket_file_scan(lines, source_name)
    marks = scan.agg(F.coalesce(F.max("ticket_identifier"), F.lit(0)).alias("max_id"),
                     F.coalesce(F.max("file_number"), F.lit(0)).alias("max_file")).first()
    if n is None:
        latest = scan.where(F.col("file_number") == F.lit(int(marks["max_file"])))
        n = latest.count()
    values = source_values(spark, tables, source_name)
    generated = synth.synthesize_ticket_lines(spark, n, seed, clock, int(marks["max_id"]),
                                              values["support_area"], values["agent"], values["customer_type"])
    name = f"{int(marks['max_file']) + 1}_{source_name}_Data_{_stamp(clock)}.csv"
    folder = folder or scratch_path(spark, "deliveries")
    write_delivery(generated.withColumnRenamed("line_key", "row_pos"), folder, name)
    back = scan_deliveries(spark, folder, source_name)
    return tickets.ticket_file_scan(back, source_name).drop("file_number", "file_name", "row_pos")


def json_feed_synthesis(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED,
                        clock: str = DEFAULT_CLOCK, source_name: str = "ORBITA",
                        folder: str | None = None) -> DataFrame:
    writes = read_table(spark, tables, "contact_documents")
    collection = documents.apply_writes(writes)
    marks = documents.top_marks(writes).first()
    if n is None:
        n = writes.select("_id").distinct().count()
    values = source_values(spark, tables, source_name)
    new_docs = synth.synthesize_documents(spark, n, seed, clock, int(marks["max_serial_number"]),
                                          int(marks["max_record_id"]), values["support_area"],
                                          values["agent"], values["customer_type"])
    stamped = new_docs.withColumn("written_at", F.lit(clock).cast("timestamp_ntz"))
    folder = folder or scratch_path(spark, "collection")
    documents.write_collection(documents.apply_writes(stamped, collection), folder)
    written = read_collection(spark, folder)
    return written.join(new_docs.select("_id"), "_id", "left_semi").drop("written_at")


def xml_feed_synthesis(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED,
                       clock: str = DEFAULT_CLOCK, source_name: str = "KESTREL", topic: str = "kestrel-interactions",
                       folder: str | None = None) -> DataFrame:
    keyed = messages.archivable_keys(read_table(spark, tables, "xml_messages"))
    marks = keyed.agg(F.coalesce(F.max("archive_id"), F.lit(0)).alias("serial"),
                      F.coalesce(F.max("stream_record_id"), F.lit(0)).alias("ident"),
                      F.count(F.lit(1)).alias("n")).first()
    n = int(marks["n"]) if n is None else n
    values = source_values(spark, tables, source_name)
    out = synth.synthesize_messages(spark, n, seed, clock, int(marks["serial"]), int(marks["ident"]),
                                    values["support_area"], values["agent"], values["customer_type"])
    folder = folder or scratch_path(spark, "topic")
    published = out.select(
        F.col("message").cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        (F.col("serial_number") - F.lit(int(marks["serial"])) - 1).cast("bigint").alias("offset"),
        F.lit(clock).cast("timestamp_ntz").alias("timestamp"))
    published.write.mode("errorifexists").parquet(f"{folder}/messages")
    (out.agg(F.max("serial_number").alias("max_serial_number"), F.max("support_identifier").alias("max_record_id"))
     .coalesce(1).write.mode("errorifexists").json(f"{folder}/marks"))
    # Draws are keyed by (seed, row, field), so recomputing the batch gives the published rows.
    return out
