"""Ticket deliveries: pipe-delimited CSV files named ``<N>_<SOURCE>_Data_<stamp>.csv``.

``scan_deliveries`` reads a folder of such files, as ``write_deliveries`` writes them, into the same line layout as the ``ticket_lines`` table: file name, 1-based
line position, modification time and the thirteen feed fields as raw text. Files at or below a mark
are filtered on ``_metadata`` before the scan, so Spark never opens them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.schemas import TICKET_FIELDS
from ringledger.sources.storage import name_files, remove

LINE_COLUMNS = ["file_name", "row_pos", "file_modified"] + TICKET_FIELDS


def feed_name_regex(source_name: str) -> str:
    """Regex for a delivery name of one source; group 1 is the file number."""
    return r"^([0-9]+)_" + re.escape(source_name) + r"_Data_.*\.csv$"


def file_number(name_col, source_name: str):
    """The delivery number as bigint, or NULL when the name is not a delivery of the source."""
    rx = "(?s)" + feed_name_regex(source_name)
    return F.when(name_col.rlike(rx), F.regexp_extract(name_col, rx, 1).try_cast("bigint"))


def _csv_schema() -> T.StructType:
    return T.StructType([T.StructField(f.upper(), T.StringType()) for f in TICKET_FIELDS])


def scan_deliveries(spark: SparkSession, folder: str, source_name: str,
                    above_mark: int | None = None) -> DataFrame:
    """Read delivery files into the line layout, numbering lines within each delivery.

    A delivery is a file, or a directory of part files, whose name matches the source's pattern. Quoted fields
    may hold line breaks, so a file is read by one task; its lines are numbered in the order of the scan.
    """
    name_rx = r"(?:^|/)(?:file_name=)?([0-9]+_" + re.escape(source_name) + r"_Data_[^/]*\.csv)(?:/|$)"
    raw = (spark.read.schema(_csv_schema())
           .options(sep="|", header="true", quote='"', escape='"', mode="PERMISSIVE", multiLine="true",
                    recursiveFileLookup="true", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false")
           .csv(folder))
    path = F.col("_metadata.file_path")
    delivery = F.regexp_extract(path, name_rx, 1)
    lines = raw.select(
        delivery.alias("file_name"),
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        *[F.col(f.upper()).alias(f) for f in TICKET_FIELDS],
    ).where(F.col("file_name") != "")
    number = F.regexp_extract("file_name", r"^([0-9]+)_", 1).try_cast("bigint")
    if above_mark is not None:
        lines = lines.where(number > F.lit(above_mark))
    # The id is taken after the filters so file pruning stays on.
    lines = lines.withColumn("_mid", F.monotonically_increasing_id())
    splits = (lines.groupBy("file_name", "_path", "_block")
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = F.sum("_n").over(
        Window.partitionBy("file_name").orderBy("_path", "_block")
        .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "_path", "_block", "_first",
                           F.coalesce(earlier, F.lit(0)).alias("_before"))
    # One row per file, so the lines need no shuffle.
    numbered = lines.join(F.broadcast(splits), ["file_name", "_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("row_pos"),
        "file_modified", *TICKET_FIELDS)


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Write each delivery's lines, in row order, as one quoted pipe-delimited CSV file named as the delivery.

    The header carries the upper-case feed names; every field is quoted and NULL is an empty field. Files keep
    the newest ``file_modified`` of their lines, if there is one, as modification time. Spark writes to a folder
    of its own first, and each file moves to its name when it is complete; a name that is taken is an error.
    Copies of a line (the same ``file_name`` and ``row_pos``) are written once.
    """
    spark, staged = lines.sparkSession, f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    ordered = lines.select("file_name", "row_pos", *TICKET_FIELDS).repartition("file_name")
    ordered = ordered.dropDuplicates(["file_name", "row_pos"]).sortWithinPartitions("file_name", "row_pos")
    (ordered.select("file_name", *[F.col(f).alias(f.upper()) for f in TICKET_FIELDS])
     .write.partitionBy("file_name")
     .options(sep="|", header="true", quote='"', escape='"', quoteAll="true",
              emptyValue='""', nullValue="", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false")
     .csv(staged))
    modified = {}
    if "file_modified" in lines.columns:
        # One row per delivery.
        newest = F.unix_millis(F.max("file_modified").cast("timestamp"))
        modified = {r[0]: r[1] for r in lines.groupBy("file_name").agg(newest).collect()}
    try:
        name_files(spark, staged, folder, modified)
    finally:
        remove(spark, staged)


def list_deliveries(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    """The delivery files of a source in a folder, from a file listing (contents are not read).

    One row per delivery: ``file_name``, ``file_number``, ``modified`` (its newest file's
    modification time) and ``bytes``.
    """
    name_rx = r"(?:^|/)(?:file_name=)?([0-9]+_" + re.escape(source_name) + r"_Data_[^/]*\.csv)(?:/|$)"
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
               .select("path", "modificationTime", "length"))
    named = listing.select(F.regexp_extract("path", name_rx, 1).alias("file_name"), "modificationTime", "length") \
        .where(F.col("file_name") != "")
    return named.groupBy("file_name").agg(
        F.max("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.sum("length").cast("bigint").alias("bytes")).withColumn(
        "file_number", F.regexp_extract("file_name", r"^([0-9]+)_", 1).cast("bigint"))


def delivery_inventory(listing: DataFrame) -> DataFrame:
    """File count, most recently modified delivery (ties to the higher number), next free number."""
    latest = F.max(F.struct("modified", "file_number", "file_name"))
    one = listing.agg(F.count(F.lit(1)).cast("bigint").alias("file_count"), latest.alias("_l"),
                      F.coalesce(F.max("file_number"), F.lit(0)).cast("bigint").alias("max_file_number"))
    return one.select("file_count", F.col("_l.file_name").alias("latest_file"),
                      F.col("_l.modified").alias("latest_modified"), "max_file_number",
                      (F.col("max_file_number") + 1).alias("next_file_number"))


def write_delivery(lines: DataFrame, folder: str, name: str) -> str:
    """Write one delivery as a file of that name; returns its path."""
    write_deliveries(lines.withColumn("file_name", F.lit(name)), folder)
    return f"{folder.rstrip('/')}/{name}"
