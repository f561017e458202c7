"""What the columns of the three feeds mean, kept with the columns as metadata.

Spark stores a column's ``comment`` in Parquet files and in catalog tables, so the descriptions are still
there when a table is read again, and ``DESCRIBE TABLE`` shows them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKETS = {
    "file_name": "delivery file that held the line", "row_pos": "place of the line in its file, from 1", "file_modified": "when the file was last changed",
    "ticket_identifier": "number of the support ticket; a revision repeats it", "support_category": "what the customer needed help with",
    "agent_name": "code name of the agent", "date_of_call": "start of the contact as MMddyyyyHHmmss",
    "call_status": "how the contact ended: COMPLETED, DROPPED or TRANSFERRED", "call_type": "channel of the contact",
    "type_of_customer": "customer segment", "duration": "seconds spent with the customer", "work_time": "seconds of work after the contact",
    "ticket_status": "state of the customer's question", "resolved_in_first_contact": "1 if the first contact settled it, else 0",
    "resolution_category": "who solved it: the customer with self-help, or the support team", "rating": "customer's verdict, from WORST to BEST"}
DOCUMENTS = {
    "_id": "key of the document: serial number and record id", "serial_number": "place in the order of arrival", "record_id": "number of the support record",
    "interaction_id": "number of the interaction; a revision repeats it", "support_category": "what the customer needed help with",
    "agent_pseudo_name": "code name of the agent", "contact_date": "start of the contact as dd/MM/yyyy HH:mm:ss",
    "interaction_status": "how the contact ended: COMPLETED, DROPPED or TRANSFERRED", "interaction_type": "channel of the contact",
    "type_of_customer": "customer segment", "interaction_duration": "seconds spent with the customer",
    "total_time": "seconds spent with the customer and on work afterwards", "status_of_customer_incident": "state of the customer's question",
    "resolved_in_first_contact": "YES if the first contact settled it, else NO",
    "solution_type": "who solved it: the customer with self-help, or the support team", "rating": "customer's verdict, from 1 to 10",
    "written_at": "when the document was written"}
MESSAGES = {
    "partition": "partition of the topic", "offset": "place of the message in its partition", "archive_id": "serial number of the message",
    "stream_record_id": "number of the support record; a revision repeats it", "contact_regarding": "what the customer needed help with",
    "agent_code": "code name of the agent", "date_of_interaction": "start of the contact",
    "status_of_interaction": "how the contact ended: INTERACTION COMPLETED, CUSTOMER DROPPED or TRANSFERRED", "type_of_interaction": "channel of the contact",
    "customer_type": "customer segment", "contact_duration": "seconds spent with the customer",
    "after_contact_work_time": "seconds of work after the contact", "incident_status": "state of the customer's question",
    "first_contact_solve": "whether the first contact settled it", "type_of_resolution": "who solved it: the customer with self-help, or the support team",
    "support_rating": "customer's verdict, from 1 to 5", "time_stamp": "when the record was made"}


def described(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """The same rows, with each column's description as its comment. A column without one is an error."""
    if missing := set(df.columns) - set(descriptions):
        raise KeyError(f"no description of {', '.join(sorted(missing))}")
    return reduce(lambda d, f: d.withMetadata(f.name, f.metadata | {"comment": descriptions[f.name]}), df.schema, df)


def data_dictionary(feed: str, df: DataFrame) -> DataFrame:
    """A row for each column of a described table: its type, its description and how many rows have a value."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    fields = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                       F.lit(f.metadata["comment"]).alias("description"), F.col(f"`{f.name}`").alias("filled_rows")) for f in df.schema]
    return counts.select(F.lit(feed).alias("feed"), F.inline(F.array(*fields)))
