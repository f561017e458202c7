"""Ticket delivery operators: feed-file scan, new-file selection, cleaning, rejects and dedup.

Input is the line layout of a delivery folder (``file_name``, ``row_pos``, ``file_modified`` and
the thirteen raw feed fields), either the ``ticket_lines`` table or ``scan_deliveries`` output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ringledger.functions.text import (clean_rating, lenient_int, parse_fixed_timestamp,
                                       rating_score, strict_int, row_hash, business_key)
from ringledger.operators.common import latest_per_key
from ringledger.schemas import TICKET_FIELDS, TICKET_ATTRIBUTES
from ringledger.sources.ticket_files import file_number

CALL_TIME_LAYOUT = "MMddyyyyHHmmss"


def feed_lines_with_copies(lines: DataFrame, source_name: str) -> DataFrame:
    """Lines of the source's delivery files with ``file_number``, captured copies included.

    Steps that keep one line per ticket need no separate distinct: copies are identical rows,
    so the per-ticket reduction collapses them for free and the largest table is shuffled once.
    """
    number = file_number(F.col("file_name"), source_name)
    return lines.withColumn("file_number", number).where(F.col("file_number").isNotNull())


def feed_file_lines(lines: DataFrame, source_name: str) -> DataFrame:
    """Distinct lines of the source's delivery files, with ``file_number``; other names are not read.

    Copies of a captured line share (file_name, row_pos), so the key alone identifies a line.
    """
    return feed_lines_with_copies(lines, source_name).dropDuplicates(["file_name", "row_pos"])


def ticket_file_scan(lines: DataFrame, source_name: str) -> DataFrame:
    """Feed lines typed as the loader reads them: integer ticket id, twelve text fields."""
    feed = feed_file_lines(lines, source_name)
    return feed.select("file_number", "file_name", "row_pos",
                       strict_int("ticket_identifier").alias("ticket_identifier"),
                       *TICKET_ATTRIBUTES)


def files_summary(lines: DataFrame) -> DataFrame:
    """Per file name: latest modification time and distinct line count."""
    return lines.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.count_distinct("row_pos").alias("line_count"))


def highest_file_number(lines: DataFrame, source_name: str, mark: int) -> int | None:
    """The highest number above the mark of a delivery file; None when there is no such file."""
    number = file_number(F.col("file_name"), source_name)
    return lines.select("file_name").distinct().where(number > F.lit(mark)).agg(F.max(number)).first()[0]


def new_ticket_files(lines: DataFrame, source_name: str, mark: int) -> DataFrame:
    """Delivery files numbered strictly above the mark, in load order (by number, then name)."""
    number = file_number(F.col("file_name"), source_name)
    new = lines.where(number > F.lit(mark))
    summary = (new.groupBy("file_name")
               .agg(F.max("file_modified").alias("file_modified"),
                    F.count_distinct("row_pos").alias("line_count"))
               .withColumn("file_number", file_number(F.col("file_name"), source_name)))
    # One row per file: the window runs over the small per-file table, not over lines.
    order = F.row_number().over(Window.orderBy("file_number", "file_name"))
    return summary.select("file_number", "file_name", "file_modified", "line_count",
                          order.cast("int").alias("load_order"))


def ticket_file_inventory(lines: DataFrame, source_name: str) -> DataFrame:
    """File count, latest modified file (ties to the higher number) and next free file number."""
    per_file = (lines.withColumn("file_number", file_number(F.col("file_name"), source_name))
                .where(F.col("file_number").isNotNull())
                .groupBy("file_name", "file_number")
                .agg(F.max("file_modified").alias("modified")))
    latest = F.max(F.struct("modified", "file_number", "file_name"))
    one = per_file.agg(F.count(F.lit(1)).alias("file_count"), latest.alias("_l"),
                       F.max("file_number").alias("_max"))
    max_number = F.coalesce(F.col("_max"), F.lit(0)).cast("bigint")
    return one.select(
        F.col("file_count").cast("bigint").alias("file_count"),
        F.col("_l.file_name").alias("latest_file"),
        F.col("_l.modified").alias("latest_modified"),
        max_number.alias("max_file_number"),
        (max_number + 1).alias("next_file_number"))


def skipped_file_report(lines: DataFrame, source_name: str, mark: int) -> DataFrame:
    """Every file the next load will not read, with the reason and whether it arrived late."""
    per_file = (files_summary(lines)
                .withColumn("file_number", file_number(F.col("file_name"), source_name)))
    # The per-file table is small (one row per delivery), so a global window over it is cheap.
    earliest_new = F.min(F.when(F.col("file_number") > F.lit(mark), F.col("file_modified"))) \
        .over(Window.partitionBy())
    per_file = per_file.withColumn("_earliest_new", earliest_new)
    skipped = per_file.where(F.col("file_number").isNull() | (F.col("file_number") <= F.lit(mark)))
    reason = F.when(F.col("file_number").isNull(), "not_feed_name").otherwise("at_or_below_mark")
    late = (F.col("file_number").isNotNull() & F.col("_earliest_new").isNotNull()
            & (F.col("file_modified") > F.col("_earliest_new")))
    return skipped.select(
        "file_name", reason.alias("reason"), "file_modified", "line_count",
        F.coalesce(late, F.lit(False)).alias("late"))


def duplicate_file_report(lines: DataFrame, source_name: str) -> DataFrame:
    """Delivery files whose content equals a lower-numbered file's, position for position.

    Each file gets an order-independent fingerprint (line count and two sums of 64-bit hashes of
    position plus the thirteen raw fields); files sharing one are candidates, each is matched to the
    lowest-numbered file of its group and the match is confirmed line by line with a join on
    position, so hash collisions cannot produce a false report.
    """
    feed = feed_lines_with_copies(lines, source_name)
    text = F.concat_ws("\u0001", F.col("row_pos").cast("string"),
                       *[F.coalesce(F.concat(F.lit("="), F.col(f)), F.lit("~")) for f in TICKET_FIELDS])
    # Only the hashes of all lines are shuffled; whole lines only of files that share a fingerprint.
    hashed = feed.select("file_name", "file_number", "row_pos", F.xxhash64(text).alias("_h1"),
                         F.xxhash64(F.lit("second"), text).alias("_h2")).dropDuplicates(["file_name", "row_pos"])
    prints = hashed.groupBy("file_name", "file_number").agg(
        F.count(F.lit(1)).alias("line_count"), *[F.sum(F.col(f"_h{i}").cast("decimal(38,0)")).alias(f"_s{i}") for i in (1, 2)])
    first = F.min(F.struct("file_number", "file_name")).over(Window.partitionBy("line_count", "_s1", "_s2"))
    candidates = (prints.withColumn("_first", first)
                  .where(F.col("_first.file_number") < F.col("file_number"))
                  .select("file_name", "file_number", "line_count",
                          F.col("_first.file_name").alias("duplicate_of")))
    # One row per delivery file: small enough to broadcast.
    pairs = F.broadcast(candidates.select("file_name", "duplicate_of"))
    originals = F.broadcast(candidates.select("duplicate_of").distinct())
    mine = (feed.select("file_name", "row_pos", *TICKET_FIELDS).join(pairs, "file_name")
            .dropDuplicates(["file_name", "row_pos"]))
    theirs = (feed.select(F.col("file_name").alias("duplicate_of"), "row_pos",
                          *[F.col(f).alias("_o_" + f) for f in TICKET_FIELDS])
              .join(originals, "duplicate_of", "left_semi").dropDuplicates(["duplicate_of", "row_pos"]))
    same = F.lit(True)
    for f in TICKET_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col("_o_" + f))
    mismatches = (mine.join(theirs, ["duplicate_of", "row_pos"], "left")
                  .where(~same)
                  .select("file_name").distinct())
    return (candidates.join(mismatches, "file_name", "left_anti")
            .select("file_name", "file_number", "duplicate_of",
                    F.col("line_count").cast("bigint").alias("line_count")))


def quarantine_rejects(feed_lines: DataFrame) -> DataFrame:
    """Lines whose ticket id is missing or not an integer, with the raw id text."""
    rejected = feed_lines.where(strict_int("ticket_identifier").isNull())
    return rejected.select("file_name", "row_pos",
                           F.when(F.col("ticket_identifier") != "", F.col("ticket_identifier"))
                           .alias("raw_identifier"), *TICKET_ATTRIBUTES)


def clean_tickets(scan: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Lenient integer casts, rating restricted to its words, call time parsed and rating scored.

    ``keep`` names more columns to carry through.
    """
    return scan.select(
        "file_number", "file_name", "row_pos", "ticket_identifier", "support_category",
        "agent_name", "date_of_call", "call_status", "call_type", "type_of_customer",
        lenient_int("duration").alias("duration"),
        lenient_int("work_time").alias("work_time"),
        "ticket_status",
        lenient_int("resolved_in_first_contact").alias("resolved_in_first_contact"),
        "resolution_category",
        clean_rating("rating").alias("rating"),
        parse_fixed_timestamp("date_of_call", CALL_TIME_LAYOUT).alias("interaction_date"),
        rating_score(clean_rating("rating")).alias("customer_rating"),
        *keep,
    )


SCAN_COLUMNS = ["file_number", "file_name", "row_pos", "ticket_identifier", *TICKET_ATTRIBUTES]


def dedup_latest(scan: DataFrame, key_prefix: str, step: list[str] = ()) -> DataFrame:
    """One cleaned line per ticket id (and ``step``): the last to arrive (file number, then position, then file name).

    Only the lines that are kept get cleaned.
    The reduction is keyed by the business key (one-to-one with the id), so its output is already
    partitioned the way the history join needs it and that join shuffles only the history side.
    A ticket with a huge number of lines is reduced map-side before the shuffle.
    """
    keyed = (scan.where(F.col("ticket_identifier").isNotNull())
             .withColumn("source_system_identifier", business_key(key_prefix, F.col("ticket_identifier"))))
    key = ["source_system_identifier", *step]
    return clean_tickets(latest_per_key(keyed, key, ["file_number", "row_pos", "file_name"], SCAN_COLUMNS), keep=key)


def ticket_row_hash(deduped: DataFrame) -> DataFrame:
    """The change-detection hash of the cleaned feed values of each deduplicated ticket."""
    hashed = row_hash(*[F.col(c) for c in TICKET_FIELDS])
    return deduped.withColumn("source_hash_key", hashed)
