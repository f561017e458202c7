"""The message topic: a Kafka topic, or a folder of Parquet files with the same columns.

Both give rows of (value binary, topic, partition, offset, timestamp). The Parquet form is how
a captured topic is stored and replayed; the Kafka form needs the Kafka connector on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.schemas import TOPIC_SCHEMA

TOPIC_COLUMNS = TOPIC_SCHEMA.fieldNames()


def decode(messages: DataFrame) -> DataFrame:
    """Distinct (partition, offset) messages with the value decoded as UTF-8 text.

    Re-read messages repeat whole rows; (topic, partition, offset) identifies a message.
    """
    return (messages.dropDuplicates(["topic", "partition", "offset"])
            .withColumn("payload", F.col("value").cast("string")))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic stored as Parquet (batch)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict | None = None, file_glob: str | None = None) -> DataFrame:
    """The topic as a stream: a Kafka subscription or a folder of Parquet message files.

    For Kafka, ``source`` is the topic name and ``options`` must include
    ``kafka.bootstrap.servers``; the first start reads from the earliest offsets. For files,
    ``source`` is a folder and ``file_glob`` optionally restricts which files belong to the topic.
    """
    options = dict(options or {})
    if file_glob:
        options["pathGlobFilter"] = file_glob
    if fmt == "kafka":
        # Bound each micro-batch so its per-partition ordering work stays in memory.
        options.setdefault("maxOffsetsPerTrigger", "5000000")
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest").options(**options))
        raw = reader.load()
        return raw.select("value", "topic", "partition", "offset",
                          F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
    return spark.readStream.schema(TOPIC_SCHEMA).options(**options).format(fmt).load(source)


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish rows of (value, topic, partition, offset, timestamp) to a topic folder or to Kafka.

    For Kafka, ``target`` is the topic and ``options`` must include ``kafka.bootstrap.servers``;
    the broker assigns partitions and offsets, so only the value is sent.
    """
    if fmt == "kafka":
        (messages.select("value").write.format("kafka").option("topic", target)
         .options(**(options or {})).save())
        return
    messages.select(*TOPIC_COLUMNS).write.mode("errorifexists").format(fmt).save(target)
