"""A live view of the message topic: hourly totals that are kept up to date while the stream runs.

Consumers may read messages again at any time, so each message is counted by its offset once and for all.
Which offsets were counted is stream state: a compressed bitmap for every ``BLOCK`` offsets of a partition,
a few bytes once all of them have come. What is new goes on as sums by hour into a second aggregation, whose
small result replaces the published table after every micro-batch. Both states are part of the checkpoint.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ringledger.operators.messages import contact_facts
from ringledger.sources.storage import remove
from ringledger.sources.tables import publish
from ringledger.sources.topic import read_topic_stream

BLOCK = 1 << 16
#: Message files read in one micro-batch, so that its tasks need no more memory when the topic is longer.
BATCH_BYTES = 64 << 20
SUMS = ["messages", "rejected", "dropped", "seconds", "timed"]
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def count_new(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Sums by hour over the messages of one block of offsets that were not counted before."""
    seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)) if state.exists else np.zeros(BLOCK, np.uint8)
    for part in parts:
        new = part[seen[part["place"]] == 0].drop_duplicates("place")
        seen[new["place"]] = 1
        if len(new):
            yield new.groupby("hour", as_index=False)[SUMS].sum()
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Messages, rejects, dropped contacts and mean contact duration in seconds by clock hour of arrival.

    ``messages`` is the topic as a stream. A message counts for its own hour however late it comes; hours
    without any message have no row.
    """
    facts = contact_facts(messages).select(
        "topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block"), (F.col("offset") % BLOCK).alias("place"),
        F.expr(f"timestampdiff(HOUR, {_EPOCH}, timestamp)").alias("hour"), F.lit(1).cast("bigint").alias("messages"),
        F.col("rejected").cast("bigint").alias("rejected"), F.col("dropped").cast("bigint").alias("dropped"),
        F.coalesce("contact_duration", F.lit(0)).cast("bigint").alias("seconds"), F.col("contact_duration").isNotNull().cast("bigint").alias("timed"))
    sums = ", ".join(f"{c} long" for c in ["hour", *SUMS])
    new = facts.groupBy("topic", "partition", "block").applyInPandasWithState(
        count_new, sums, "seen binary", "append", GroupStateTimeout.NoTimeout)
    total = new.groupBy("hour").agg(*[F.sum(c).alias(c) for c in SUMS])
    return total.select(F.expr(f"timestampadd(HOUR, hour, {_EPOCH})").alias("hour_start"), "messages", "rejected", "dropped",
                        F.when(F.col("timed") > 0, F.col("seconds") / F.col("timed")).alias("avg_contact_duration"))


def start_monitor(spark: SparkSession, source: str, target: str, checkpoint_path: str, fmt: str = "parquet", options: dict | None = None,
                  processing_time: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Keep the published table at ``target`` up to date with the topic; read it with ``read_published``.

    Started again with the same checkpoint, it goes on where it stopped.
    """
    written = []
    if fmt != "kafka" and "maxFilesPerTrigger" not in (options or {}):  # Spark takes one of the two limits
        options = {"maxBytesPerTrigger": str(BATCH_BYTES)} | (options or {})

    def replace(totals: DataFrame, batch_id: int) -> None:
        written.append(publish(totals.coalesce(1), target))
        if len(written) > 3:  # readers may still be at the last ones
            remove(spark, written.pop(0))

    writer = (hourly_totals(read_topic_stream(spark, source, fmt, options)).writeStream.outputMode("complete")
              .foreachBatch(replace).option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
