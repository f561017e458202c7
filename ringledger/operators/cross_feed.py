"""Views across the three feeds: one latest-revision record per business id and source.

TELVANA: the last line of each integer ticket id over all delivery files. ORBITA: the highest
serial per record id in the collection. KESTREL: the highest archive id per support identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import parse_fixed_timestamp
from ringledger.operators import documents, messages, tickets
from ringledger.operators.common import latest_per_key, lookup_side


def ticket_records(lines: DataFrame, source_name: str, source_id: int) -> DataFrame:
    raw = tickets.feed_lines_with_copies(lines, source_name)
    lines = raw.withColumn("ticket_identifier", tickets.strict_int("ticket_identifier")).where(F.col("ticket_identifier").isNotNull())
    latest = latest_per_key(lines, ["ticket_identifier"], ["file_number", "row_pos", "file_name"], ["date_of_call", "agent_name"])
    return latest.select(F.lit(source_id).cast("bigint").alias("source_id"),
                         F.to_date(parse_fixed_timestamp("date_of_call", tickets.CALL_TIME_LAYOUT)).alias("contact_day"),
                         F.col("agent_name").alias("agent_code"))


def document_records(collection: DataFrame, source_id: int) -> DataFrame:
    latest = documents.latest_revision(collection)
    day = F.to_date(parse_fixed_timestamp(F.col("contact_date"), "dd/MM/yyyy HH:mm:ss"))
    return latest.select(F.lit(source_id).cast("bigint").alias("source_id"), day.alias("contact_day"),
                         F.col("agent_pseudo_name").alias("agent_code"))


def message_records(topic: DataFrame, source_id: int) -> DataFrame:
    """Per support identifier (0 excluded), what the archive's latest revision says.

    Two elements of each message are all that is needed, so they are read together with its keys, before the
    archive's rule is applied.
    """
    elements = ["DATE_OF_INTERACTION", "AGENT_CODE"]
    keyed = messages.extract_keys(topic.withColumn("payload", F.col("value").cast("string")), elements)
    p = keyed.where(F.col("archive_id").isNotNull()).select(
        "archive_id", "stream_record_id", "timestamp", "partition", "offset", F.struct(*elements).alias("streaming_data"))
    latest = messages.archive_latest_revision(messages.archive_from(p))
    day = F.to_date(parse_fixed_timestamp(F.col("streaming_data.DATE_OF_INTERACTION"), "yyyyMMddHHmmss"))
    return latest.select(F.lit(source_id).cast("bigint").alias("source_id"), day.alias("contact_day"),
                         F.col("streaming_data.AGENT_CODE").alias("agent_code"))


def daily_volume(records: DataFrame) -> DataFrame:
    return records.groupBy("source_id", "contact_day").agg(F.count(F.lit(1)).cast("bigint").alias("contacts"))


def agent_activity(records: DataFrame, agents: DataFrame) -> DataFrame:
    counts = records.groupBy("source_id", "agent_code").agg(F.count(F.lit(1)).cast("bigint").alias("contacts"))
    known = (agents.where(F.col("active_flag") == 1)
             .select(F.col("source_id").alias("_sid"), F.col("pseudo_code").alias("_code")).distinct()
             .withColumn("_known", F.lit(True)))
    joined = counts.join(lookup_side(known),
                         (counts["source_id"] == known["_sid"]) & (counts["agent_code"] == known["_code"]), "left")
    return joined.select("source_id", "agent_code", "contacts",
                         F.coalesce("_known", F.lit(False)).alias("known"))
