"""Keep the message feed's type-2 history current while its topic streams.

Two tables are kept in ranges of their ids. ``serials`` knows which message counts for each serial number: the
latest by time, partition and offset. ``revisions`` has the conformed content of those messages by interaction,
with the dates and flags of the versions among them. A micro-batch changes only the ranges of its own serials
and interactions. A late revision takes its place by serial number, and a serial that is sent again for another
interaction leaves the earlier one.

A micro-batch first writes both tables' new ranges below the checkpoint, then copies them over the old ones. A
stop in between does no harm: the same micro-batch comes again and is copied from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ringledger.operators.common import latest_per_key
from ringledger.operators.history import revision_versions
from ringledger.operators.loading import conform_records
from ringledger.operators.messages import extract_keys
from ringledger.operators.record_feeds import message_fields
from ringledger.schemas import FACT_ATTRIBUTES, FACT_SCHEMA, TOPIC_SCHEMA
from ringledger.sources.ranges import read_ranges, replace_ranges, touched_ranges
from ringledger.sources.storage import complete_folders, remove
from ringledger.sources.topic import read_topic_stream

#: What decides between messages with one serial number.
ARRIVAL = ["timestamp", "partition", "offset"]
SERIALS = T.StructType([T.StructField("archive_id", T.LongType()), T.StructField("stream_record_id", T.LongType()),
                        *[TOPIC_SCHEMA[c] for c in ARRIVAL]])
CONTENT = ["source_system_identifier", *FACT_ATTRIBUTES, "source_hash_key", "is_valid_data"]
DATES = ["active_flag", "start_date", "end_date"]
REVISIONS = T.StructType([
    *SERIALS.fields[:2], *[FACT_SCHEMA[c] for c in CONTENT], T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("withdrawn", T.BooleanType()), T.StructField("changed", T.BooleanType()), *[FACT_SCHEMA[c] for c in DATES]])


def message_revisions(messages: DataFrame, source_name: str, source_id: int, lookups: dict) -> DataFrame:
    """One conformed row per serial number: its latest message, with the ``ARRIVAL`` columns."""
    keyed = extract_keys(messages.withColumn("payload", F.col("value").cast("string"))).where("archive_id is not null")
    keep = ["archive_id", "stream_record_id", "time_stamp", *ARRIVAL]
    rows = conform_records(message_fields(keyed, source_name, keep), lookups, source_id, keep)
    return latest_per_key(rows, ["archive_id"], ARRIVAL, [*ARRIVAL, "stream_record_id", "time_stamp", *CONTENT])


def _prepare(spark: SparkSession, fresh: DataFrame, target: str, staged: str) -> None:
    """Write the new content of all ranges that the messages ``fresh`` change below ``staged``."""
    known = read_ranges(spark, f"{target}/serials", SERIALS, touched_ranges(fresh.select("archive_id")))
    old = known.select("archive_id", F.col("stream_record_id").alias("old_id"), F.struct(*ARRIVAL).alias("old"))
    newer = fresh.join(old, "archive_id", "left").where(F.col("old").isNull() | (F.struct(*ARRIVAL) > F.col("old")))
    newer.drop("old").write.parquet(f"{staged}/newer")
    newer = spark.read.parquet(f"{staged}/newer")
    serials = known.join(newer, "archive_id", "left_anti").unionByName(newer.select(*SERIALS.names))
    serials.write.parquet(f"{staged}/serials")

    # A serial's row stays with its earlier interaction as withdrawn, so that no range it was in is left without rows.
    moved = newer.where("old_id <> 0 and old_id <> stream_record_id").select("archive_id", F.col("old_id").alias("stream_record_id"))
    changes = newer.where("stream_record_id <> 0").withColumn("withdrawn", F.lit(False)).drop("old_id", *ARRIVAL).unionByName(
        moved.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True)
    stored = read_ranges(spark, f"{target}/revisions", REVISIONS, touched_ranges(changes.select("stream_record_id")))
    kept = stored.drop("changed", *DATES).join(newer, "archive_id", "left_anti")
    revisions = revision_versions(kept.unionByName(changes), ["stream_record_id", "withdrawn"], "archive_id")
    revisions.select(*REVISIONS.names).write.parquet(f"{staged}/revisions")


def history_writer(target: str, checkpoint_path: str, conform: Callable[[DataFrame], DataFrame]):
    """The ``foreachBatch`` function; ``conform`` makes ``message_revisions`` of a batch."""
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ready = complete_folders(spark, f"{checkpoint_path}/history/{batch_id}-*/revisions")
        if ready:
            staged = ready[0].rsplit("/", 1)[0]
        else:
            staged = f"{checkpoint_path}/history/{batch_id}-{uuid.uuid4().hex[:12]}"
            fresh = conform(batch).persist()
            _prepare(spark, fresh, target, staged)
            fresh.unpersist()
            written.append(staged)
        replace_ranges(spark.read.schema(SERIALS).parquet(f"{staged}/serials"), "archive_id", f"{target}/serials")
        replace_ranges(spark.read.schema(REVISIONS).parquet(f"{staged}/revisions"), "stream_record_id", f"{target}/revisions")
        while len(written) > 1:  # the last one may be needed again
            remove(spark, written.pop(0))

    return write


def start_fact_history(spark: SparkSession, source: str, target: str, checkpoint_path: str, source_name: str, source_id: int, lookups: dict,
                       fmt: str = "parquet", options: dict | None = None, processing_time: str = "1 minute",
                       available_now: bool = False) -> StreamingQuery:
    """Keep the history at ``target`` up to date with the topic; read it with ``read_fact_history``.

    ``lookups`` find dimension ids by name. Started again with the same checkpoint, it goes on where it stopped;
    with a new one it reads the topic again, which changes nothing.
    """
    writer = history_writer(target.rstrip("/"), checkpoint_path.rstrip("/"), lambda batch: message_revisions(batch, source_name, source_id, lookups))
    stream = (read_topic_stream(spark, source, fmt, options).writeStream.foreachBatch(writer)
              .option("checkpointLocation", checkpoint_path))
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=processing_time)).start()


def read_fact_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions that the stream has stored, one row per revision that changed its interaction."""
    stored = read_ranges(spark, f"{target.rstrip('/')}/revisions", REVISIONS)
    return stored.where("changed and not withdrawn").select("archive_id", *CONTENT, *DATES)
