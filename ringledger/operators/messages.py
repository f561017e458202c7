"""XML message operators: key extraction, rejects, flattening, ordering and repeat reports.

Messages are parsed with ``from_xml`` on the JVM. Running maxima over a partition's offsets are
computed as a blocked prefix scan (per-block maxima, then a small prefix over blocks, then a
window inside each block), so a topic partition holding a third of all messages is spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import xml as X
from ringledger.functions.text import hms_to_seconds, parse_fixed_timestamp, strict_int
from ringledger.operators.common import latest_per_key
from ringledger.schemas import XML_ELEMENTS
from ringledger.sources.topic import decode

KEY_ELEMENTS = ["SERIAL_NUMBER", "SUPPORT_IDENTIFIER"]
OFFSET_BLOCK = 1 << 16


def _parsed(decoded: DataFrame, elements: list[str]) -> DataFrame:
    parsed = X.parse_record(F.col("payload"), elements)
    return decoded.withColumn("_x", parsed).withColumn(
        "_ok", X.well_formed_record(F.col("payload"), F.col("_x")))


def _computed_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep later filters on ``columns`` from parsing each message again.

    Spark moves a filter on a computed column below it, where every use in the filter computes the column anew.
    It leaves filters on the output of a generator where they are.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*columns)))).select(*df.columns)


def extract_keys(decoded: DataFrame, elements: list[str] = ()) -> DataFrame:
    """archive_id and stream_record_id of each message; all three outputs NULL when unusable.

    ``elements`` names more elements to read in the same pass; their texts come as columns of these names.
    """
    p = _parsed(decoded, [*KEY_ELEMENTS, *elements])
    serial = X.element_id(F.col("_x"), "SERIAL_NUMBER")
    ident = X.element_id(F.col("_x"), "SUPPORT_IDENTIFIER")
    usable = F.col("_ok") & serial.isNotNull() & ident.isNotNull()
    return _computed_once(p.select(
        "partition", "offset", "timestamp", "topic",
        F.when(usable, serial).alias("archive_id"),
        F.when(usable, ident).alias("stream_record_id"),
        F.when(usable, F.col("payload")).alias("streaming_data"),
        F.col("payload"),
        F.when(~F.col("_ok"), F.lit("malformed"))
        .when(F.col("_x.SERIAL_NUMBER").isNull() | F.col("_x.SUPPORT_IDENTIFIER").isNull(), "missing_element")
        .when(~usable, "not_integer").alias("reason"),
        *[X.text_or_null(F.col("_x"), e).alias(e) for e in elements]), ["archive_id", "stream_record_id"])


def key_extract(messages: DataFrame) -> DataFrame:
    return extract_keys(decode(messages)).select(
        "partition", "offset", "archive_id", "stream_record_id", "streaming_data")


def reject_quarantine(messages: DataFrame) -> DataFrame:
    keyed = extract_keys(decode(messages))
    return keyed.where(F.col("archive_id").isNull()).select("partition", "offset", "reason", "payload")


def archivable(messages: DataFrame) -> DataFrame:
    """Distinct messages with a usable archive id, with their keys, time and payload."""
    return extract_keys(decode(messages)).where(F.col("archive_id").isNotNull())


def archivable_keys(messages: DataFrame) -> DataFrame:
    """Distinct messages with a usable archive id, with their keys and time only.

    Copies are removed after parsing, so that no payload is shuffled.
    """
    keyed = extract_keys(messages.withColumn("payload", F.col("value").cast("string"))).where(F.col("archive_id").isNotNull())
    return keyed.select("topic", "partition", "offset", "timestamp", "archive_id", "stream_record_id").dropDuplicates(
        ["topic", "partition", "offset"])


def flatten_records(messages: DataFrame) -> DataFrame:
    """Typed columns of each archivable message."""
    decoded = decode(messages)
    p = _parsed(decoded, XML_ELEMENTS)
    x = F.col("_x")
    serial = X.element_id(x, "SERIAL_NUMBER")
    ident = X.element_id(x, "SUPPORT_IDENTIFIER")
    usable = F.col("_ok") & serial.isNotNull() & ident.isNotNull()
    t = lambda e: X.text_or_null(x, e)
    solve = t("FIRST_CONTACT_SOLVE")
    rating = t("SUPPORT_RATING")
    return _computed_once(p.withColumn("_usable", usable), ["_usable", "_x"]).where("_usable").select(
        "partition", "offset", serial.alias("archive_id"), ident.alias("stream_record_id"),
        t("CONTACT_REGARDING").alias("contact_regarding"),
        t("AGENT_CODE").alias("agent_code"),
        parse_fixed_timestamp(t("DATE_OF_INTERACTION"), "yyyyMMddHHmmss").alias("date_of_interaction"),
        t("STATUS_OF_INTERACTION").alias("status_of_interaction"),
        t("TYPE_OF_INTERACTION").alias("type_of_interaction"),
        t("CUSTOMER_TYPE").alias("customer_type"),
        hms_to_seconds(t("CONTACT_DURATION")).alias("contact_duration"),
        hms_to_seconds(t("AFTER_CONTACT_WORK_TIME")).alias("after_contact_work_time"),
        t("INCIDENT_STATUS").alias("incident_status"),
        F.when(solve == "TRUE", F.lit(True)).when(solve == "FALSE", F.lit(False)).alias("first_contact_solve"),
        t("TYPE_OF_RESOLUTION").alias("type_of_resolution"),
        F.when(rating.rlike("^[0-9]+$"), strict_int(rating)).alias("support_rating"),
        parse_fixed_timestamp(t("TIME_STAMP"), "yyyy/MM/dd HH:mm:ss").alias("time_stamp"))


def contact_facts(messages: DataFrame) -> DataFrame:
    """What a live view needs of each message, read-again copies included: topic, partition, offset, timestamp,
    rejected (it has no usable keys), dropped (the customer hung up) and contact_duration in seconds.
    """
    elements = [*KEY_ELEMENTS, "STATUS_OF_INTERACTION", "CONTACT_DURATION"]
    parsed = _parsed(messages.withColumn("payload", F.col("value").cast("string")), elements)
    x = F.col("_x")
    usable = F.col("_ok") & F.greatest(*[X.element_id(x, e).isNull() for e in KEY_ELEMENTS]).eqNullSafe(False)
    return parsed.select(
        "topic", "partition", "offset", "timestamp", (~usable).alias("rejected"),
        (usable & x["STATUS_OF_INTERACTION"].eqNullSafe("CUSTOMER DROPPED")).alias("dropped"),
        F.when(usable, hms_to_seconds(X.text_or_null(x, "CONTACT_DURATION"))).alias("contact_duration"))


def max_seen_before(df: DataFrame, group: str, order: str, value: str,
                    block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``max_seen``: the greatest ``value`` of earlier rows (by ``order``) in the same group.

    A blocked prefix scan: rows are cut into blocks of ``block_size`` order values, each block's
    maximum is computed map-side, a window over the small block table gives the maximum of all
    earlier blocks, and a window inside each block finishes the job.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy(group, "_blk").agg(F.max(value).alias("_bmax"))
    prior = F.max("_bmax").over(Window.partitionBy(group).orderBy("_blk")
                                .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_block.select(group, "_blk", prior.alias("_prior"))
    inner = F.max(value).over(Window.partitionBy(group, "_blk").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    joined = blocked.join(prefix, [group, "_blk"]).withColumn("_inner", inner)
    best = F.greatest("_prior", "_inner")
    return joined.withColumn("max_seen", best).drop("_blk", "_prior", "_inner")


def out_of_order(messages: DataFrame) -> DataFrame:
    """Messages whose serial is at or below one already seen earlier in the same partition."""
    keyed = archivable_keys(messages).select("partition", "offset", "archive_id", "timestamp")
    seen = max_seen_before(keyed, "partition", "offset", "archive_id")
    return seen.where(F.col("archive_id") <= F.col("max_seen")).select(
        "partition", "offset", "archive_id", "max_seen", "timestamp")


def monotonic_filter(keyed: DataFrame, mark: int = 0) -> DataFrame:
    """Messages accepted by the monotonic rule: above the mark and every earlier serial.

    Within a partition, a serial above every earlier accepted serial is exactly a serial above
    every earlier serial (a rejected serial never exceeds the accepted maximum), so the rule is a
    running maximum, which does not depend on micro-batch boundaries.
    """
    seen = max_seen_before(keyed, "partition", "offset", "archive_id")
    bar = F.greatest(F.lit(int(mark)).cast("bigint"), F.coalesce("max_seen", F.lit(int(mark)).cast("bigint")))
    return seen.where(F.col("archive_id") > bar).drop("max_seen")


def repeated_serials(messages: DataFrame) -> DataFrame:
    keyed = archivable(messages)
    agg = keyed.groupBy("archive_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct(F.sha2(F.col("payload").cast("binary"), 256)).cast("bigint").alias("distinct_payloads"),
        F.count_distinct("partition").cast("bigint").alias("partitions"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return agg.where(F.col("copies") >= 2)


def archive_from(keyed: DataFrame) -> DataFrame:
    """The archive: one row per archive_id, the latest message (timestamp, partition, offset) winning."""
    latest = latest_per_key(keyed, ["archive_id"], ["timestamp", "partition", "offset"],
                            ["timestamp", "partition", "offset", "stream_record_id", "streaming_data"])
    return latest.select("archive_id", "stream_record_id", "streaming_data")


def archive_latest_revision(archive: DataFrame) -> DataFrame:
    """Per support identifier (0 excluded), the archive row with the highest archive_id."""
    ids = archive.where(F.col("stream_record_id") != 0)
    return ids.groupBy("stream_record_id").agg(
        F.max(F.struct("archive_id", "streaming_data")).alias("_b"),
        F.count(F.lit(1)).cast("bigint").alias("revisions")).select(
        "stream_record_id", F.col("_b.archive_id").alias("archive_id"), "revisions",
        F.col("_b.streaming_data").alias("streaming_data"))


def export_messages(archive: DataFrame) -> DataFrame:
    """Rebuild each archived record as a RECORD message with the fifteen feed elements in order.

    Each child holds the archived element's text (entities decoded by the parser, then & < >
    escaped again); an empty or missing element is written empty and other elements are dropped.
    """
    p = archive.withColumn("_x", X.parse_record(F.col("streaming_data"), XML_ELEMENTS))
    message = X.record_text([(e, F.col("_x")[e]) for e in XML_ELEMENTS])
    return p.select("archive_id", message.alias("message"))
