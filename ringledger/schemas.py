"""Column lists, types and domain values shared by the jobs.

Feed field names are the lower-case forms of the CSV header; fact columns are those of the
warehouse's interaction fact table (one row per version of an interaction).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen fields of a ticket delivery, in file order (header names upper-cased on export).
TICKET_FIELDS = [
    "ticket_identifier", "support_category", "agent_name", "date_of_call", "call_status",
    "call_type", "type_of_customer", "duration", "work_time", "ticket_status",
    "resolved_in_first_contact", "resolution_category", "rating",
]
# The twelve fields after the ticket id.
TICKET_ATTRIBUTES = TICKET_FIELDS[1:]

# Customer rating words in score order: WORST scores 1, BEST scores 5.
RATING_WORDS = ["WORST", "BAD", "NEUTRAL", "GOOD", "BEST"]

# Call/interaction status, ticket (incident) status and resolution domains of the feeds.
CALL_STATUSES = ["COMPLETED", "DROPPED", "TRANSFERRED"]
CSV_CALL_TYPES = ["CALL", "CHAT", "EMAIL"]
DOC_INTERACTION_TYPES = ["CALL", "CHAT"]
INCIDENT_STATUSES = ["RESOLVED", "PENDING RESOLUTION", "PENDING CUSTOMER UPDATE",
                     "WORK IN PROGRESS", "TRANSFERRED TO ANOTHER QUEUE"]
CSV_TICKET_STATUSES = ["RESOLVED", "PENDING RESOLUTION", "WORK IN PROGRESS",
                       "TRANSFERRED TO ANOTHER QUEUE"]
SOLUTION_TYPES = ["SELF-HELP OPTION", "SUPPORT TEAM INTERVENTION"]
XML_INTERACTION_STATUSES = ["INTERACTION COMPLETED", "CUSTOMER DROPPED", "TRANSFERRED"]

# Open end of a fact version and of a dimension row.
FACT_OPEN_END = "2099-12-31 00:00:00"
DIMENSION_OPEN_END = "2999-12-31 00:00:00"

FACT_SCHEMA = T.StructType([
    T.StructField("csd_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("source_system_identifier", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("interaction_date", T.TimestampNTZType()),
    T.StructField("support_area_id", T.LongType()),
    T.StructField("interaction_status", T.StringType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("customer_type_id", T.LongType()),
    T.StructField("handle_time", T.IntegerType()),
    T.StructField("work_time", T.IntegerType()),
    T.StructField("first_contact_resolution", T.IntegerType()),
    T.StructField("query_status", T.StringType()),
    T.StructField("solution_type", T.StringType()),
    T.StructField("customer_rating", T.IntegerType()),
    T.StructField("source_hash_key", T.StringType()),
    T.StructField("data_load_id", T.LongType()),
    T.StructField("is_valid_data", T.IntegerType()),
    T.StructField("active_flag", T.IntegerType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The twelve conformed attributes whose absence makes a fact invalid.
FACT_ATTRIBUTES = [
    "agent_id", "interaction_date", "support_area_id", "interaction_status", "interaction_type",
    "customer_type_id", "handle_time", "work_time", "first_contact_resolution", "query_status",
    "solution_type", "customer_rating",
]

LOAD_RUN_SCHEMA = T.StructType([
    T.StructField("data_load_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("load_start_date", T.TimestampNTZType()),
    T.StructField("load_end_date", T.TimestampNTZType()),
    T.StructField("batch_count", T.LongType()),
    T.StructField("insert_count", T.LongType()),
    T.StructField("update_count", T.LongType()),
    T.StructField("duplicate_count", T.LongType()),
    T.StructField("upsert_count", T.LongType()),
    T.StructField("valid_count", T.LongType()),
    T.StructField("invalid_count", T.LongType()),
    T.StructField("data_valid_percentage", T.IntegerType()),
    T.StructField("load_duration", T.StringType()),
])
LOAD_RUN_COLUMNS = LOAD_RUN_SCHEMA.fieldNames()
LOAD_COUNT_COLUMNS = ["batch_count", "insert_count", "update_count", "duplicate_count",
                      "upsert_count", "valid_count", "invalid_count", "data_valid_percentage"]

FEED_SOURCE_COLUMNS = ["source_id", "source_name", "source_file_type", "dataload_strategy",
                       "last_loaded_record_id", "description", "active_flag", "start_date", "end_date"]

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("serial_number", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("interaction_id", T.LongType()),
    T.StructField("support_category", T.StringType()),
    T.StructField("agent_pseudo_name", T.StringType()),
    T.StructField("contact_date", T.StringType()),
    T.StructField("interaction_status", T.StringType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("type_of_customer", T.StringType()),
    T.StructField("interaction_duration", T.IntegerType()),
    T.StructField("total_time", T.IntegerType()),
    T.StructField("status_of_customer_incident", T.StringType()),
    T.StructField("resolved_in_first_contact", T.StringType()),
    T.StructField("solution_type", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("written_at", T.TimestampNTZType()),
])
DOCUMENT_COLUMNS = DOCUMENT_SCHEMA.fieldNames()
# Document fields that carry interaction content (not identity or write metadata).
DOCUMENT_CONTENT_FIELDS = DOCUMENT_COLUMNS[4:16]

# Child elements of a RECORD message, in feed order.
XML_ELEMENTS = [
    "SERIAL_NUMBER", "SUPPORT_IDENTIFIER", "CONTACT_REGARDING", "AGENT_CODE", "DATE_OF_INTERACTION",
    "STATUS_OF_INTERACTION", "TYPE_OF_INTERACTION", "CUSTOMER_TYPE", "CONTACT_DURATION",
    "AFTER_CONTACT_WORK_TIME", "INCIDENT_STATUS", "FIRST_CONTACT_SOLVE", "TYPE_OF_RESOLUTION",
    "SUPPORT_RATING", "TIME_STAMP",
]

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("stream_record_id", T.LongType()),
    T.StructField("streaming_data", T.StringType()),
])

# Topic stand-in layout: one row per message as a broker hands it out.
TOPIC_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
