"""The document and message feeds as fact records, so they load like the ticket feed.

Each feed's latest revision per business id (above the load's mark) becomes one record with the
lookup names (agent_name, support_category, type_of_customer), the conformed attributes and a
change-detection hash of its raw values. Choices the feeds leave open are fixed here:
a 1-10 document rating is halved and rounded up onto the 1-5 scale, a document's work time is its
total time minus its duration, and YES/TRUE count as first-contact resolution 1, NO/FALSE as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import xml as X
from ringledger.functions.text import business_key, hms_to_seconds, parse_fixed_timestamp, row_hash, strict_int
from ringledger.operators.common import latest_per_key
from ringledger.schemas import DOCUMENT_CONTENT_FIELDS, XML_ELEMENTS

RECORD_COLUMNS = ["source_system_identifier", "source_hash_key", "agent_name", "support_category",
                  "type_of_customer", "interaction_date", "interaction_status", "interaction_type",
                  "handle_time", "work_time", "first_contact_resolution", "query_status", "solution_type",
                  "customer_rating"]


def document_records(collection: DataFrame, source_name: str, mark: int) -> DataFrame:
    """Latest document per record id among documents with a serial above the mark."""
    new = collection.where(F.col("serial_number") > F.lit(mark))
    latest = latest_per_key(new, ["record_id"], ["serial_number"], ["serial_number"] + DOCUMENT_CONTENT_FIELDS)
    yes_no = F.when(F.col("resolved_in_first_contact") == "YES", 1).when(F.col("resolved_in_first_contact") == "NO", 0)
    return latest.select(
        business_key(f"{source_name} - ", F.col("record_id")).alias("source_system_identifier"),
        row_hash(F.col("record_id"), *[F.col(c) for c in DOCUMENT_CONTENT_FIELDS]).alias("source_hash_key"),
        F.col("agent_pseudo_name").alias("agent_name"),
        "support_category", "type_of_customer",
        parse_fixed_timestamp(F.col("contact_date"), "dd/MM/yyyy HH:mm:ss").alias("interaction_date"),
        "interaction_status", "interaction_type",
        F.col("interaction_duration").alias("handle_time"),
        (F.col("total_time") - F.col("interaction_duration")).alias("work_time"),
        yes_no.cast("int").alias("first_contact_resolution"),
        F.col("status_of_customer_incident").alias("query_status"),
        "solution_type",
        F.when(F.col("rating").between(1, 10), F.ceil(F.col("rating") / 2)).cast("int").alias("customer_rating"))


def message_records(archive: DataFrame, source_name: str, mark: int) -> DataFrame:
    """Latest archived message per support identifier (0 excluded) among serials above the mark."""
    new = archive.where((F.col("archive_id") > F.lit(mark)) & (F.col("stream_record_id") != 0))
    return message_fields(latest_per_key(new, ["stream_record_id"], ["archive_id"], ["archive_id", "streaming_data"]), source_name)


def message_fields(archive: DataFrame, source_name: str, keep: list[str] = ()) -> DataFrame:
    """A fact record for each archived message; ``keep`` names columns to carry through, ``time_stamp`` (of sending) included."""
    p = archive.withColumn("_x", X.parse_record(F.col("streaming_data"), XML_ELEMENTS))
    p = p.withColumn("time_stamp", parse_fixed_timestamp(X.text_or_null(F.col("_x"), "TIME_STAMP"), "yyyy/MM/dd HH:mm:ss"))
    t = lambda e: X.text_or_null(F.col("_x"), e)
    solve = t("FIRST_CONTACT_SOLVE")
    return p.select(
        business_key(f"{source_name} - ", F.col("stream_record_id")).alias("source_system_identifier"),
        # The serial number and the time of sending change with every copy of a record.
        row_hash(*[t(e) for e in XML_ELEMENTS if e not in ("SERIAL_NUMBER", "TIME_STAMP")]).alias("source_hash_key"),
        t("AGENT_CODE").alias("agent_name"),
        t("CONTACT_REGARDING").alias("support_category"),
        t("CUSTOMER_TYPE").alias("type_of_customer"),
        parse_fixed_timestamp(t("DATE_OF_INTERACTION"), "yyyyMMddHHmmss").alias("interaction_date"),
        t("STATUS_OF_INTERACTION").alias("interaction_status"),
        t("TYPE_OF_INTERACTION").alias("interaction_type"),
        hms_to_seconds(t("CONTACT_DURATION")).alias("handle_time"),
        hms_to_seconds(t("AFTER_CONTACT_WORK_TIME")).alias("work_time"),
        F.when(solve == "TRUE", 1).when(solve == "FALSE", 0).cast("int").alias("first_contact_resolution"),
        t("INCIDENT_STATUS").alias("query_status"),
        t("TYPE_OF_RESOLUTION").alias("solution_type"),
        F.when(t("SUPPORT_RATING").rlike("^[1-5]$"), strict_int(t("SUPPORT_RATING"))).alias("customer_rating"),
        *keep)
