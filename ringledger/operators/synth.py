"""Feed synthesis as distributed, seeded table jobs.

Rows are generated from ``spark.range`` and every value is a draw keyed by (seed, row, field), so
a batch is the same at any partition count. Revisions that must be numbered in sequence get their
serials from a blocked prefix count (per-block counts, a small prefix over blocks, a window inside
each block) rather than a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions import xml as X
from ringledger.functions.draws import choice, randint, uniform
from ringledger.functions.text import seconds_to_hms
from ringledger.schemas import (CALL_STATUSES, CSV_CALL_TYPES, CSV_TICKET_STATUSES, DOC_INTERACTION_TYPES,
                                INCIDENT_STATUSES, RATING_WORDS, SOLUTION_TYPES, TICKET_ATTRIBUTES,
                                XML_ELEMENTS, XML_INTERACTION_STATUSES)

NULL_RATE = 0.1
REVISION_RATE = 0.25
PREFIX_BLOCK = 1 << 20
#: New records that one task makes.
TASK_RECORDS = 1 << 16


def count_before(df: DataFrame, order: str, flag: str, block: int = PREFIX_BLOCK) -> DataFrame:
    """Add ``_before``: how many earlier rows (by ``order``) have ``flag`` set."""
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    per_block = blocked.groupBy("_blk").agg(F.count_if(flag).alias("_c"))
    # One row per block of a million rows: a small table, so a global window over it is cheap.
    prior = F.sum("_c").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_block.select("_blk", F.coalesce(prior, F.lit(0)).alias("_prior"))
    inner = F.count_if(flag).over(Window.partitionBy("_blk").orderBy(order)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (blocked.join(F.broadcast(prefix), "_blk")
            .withColumn("_before", (F.col("_prior") + F.coalesce(inner, F.lit(0))).cast("bigint"))
            .drop("_blk", "_prior"))


def _numbered_revisions(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Rows 1 to ``n``: whether a revision follows (``_rev``), and how many did before (``_before``).

    Counting leaves millions of these small rows in a task. They are dealt out again, so that making whole records
    of them takes many tasks of bounded size.
    """
    base = spark.range(1, int(n) + 1).withColumn("_rev", uniform(seed, F.col("id"), "revise") < REVISION_RATE)
    return count_before(base, "id", "_rev").repartition(max(1, -(-int(n) // TASK_RECORDS)), "id")


def _null_one(fields: dict[str, Column], seed: int, key: Column, nullable: list[str]) -> dict[str, Column]:
    """With probability NULL_RATE, NULL exactly one of the nullable fields (uniformly chosen)."""
    hit = uniform(seed, key, "null_hit") < NULL_RATE
    pick = F.floor(uniform(seed, key, "null_pick") * len(nullable)).cast("int")
    out = dict(fields)
    for i, name in enumerate(nullable):
        out[name] = F.when(hit & (pick == i), F.lit(None).cast("string")).otherwise(fields[name])
    return out


def _ticket_fields(seed: int, key: Column, tag: str, ticket_id: Column, clock: Column,
                   categories, agents, customer_types) -> dict[str, Column]:
    u = lambda name: uniform(seed, key, f"{tag}:{name}")
    duration = randint(20, 600, u("duration"))
    work = randint(10, duration - 10, u("work_time"))
    call_time = clock - F.make_dt_interval(F.lit(0), F.lit(0), duration.cast("int"), F.lit(0))
    return {
        "ticket_identifier": ticket_id.cast("string"),
        "support_category": choice(categories, u("category")),
        "agent_name": choice(agents, u("agent")),
        "date_of_call": F.date_format(call_time, "MMddyyyyHHmmss"),
        "call_status": choice(CALL_STATUSES, u("status")),
        "call_type": choice(CSV_CALL_TYPES, u("type")),
        "type_of_customer": choice(customer_types, u("customer")),
        "duration": duration.cast("string"),
        "work_time": work.cast("string"),
        "ticket_status": choice(CSV_TICKET_STATUSES, u("ticket_status")),
        "resolved_in_first_contact": randint(0, 1, u("resolved")).cast("string"),
        "resolution_category": choice(SOLUTION_TYPES, u("resolution")),
        "rating": choice(RATING_WORDS, u("rating")),
    }


def synthesize_ticket_lines(spark: SparkSession, n: int, seed: int, clock, start_id: int,
                            categories: list[str], agents: list[str], customer_types: list[str]) -> DataFrame:
    """N new ticket lines, each possibly followed by a revision of a random earlier ticket.

    Output: ``line_key`` (the order of lines in the delivery) and the thirteen feed fields as text.
    """
    t = F.lit(clock).cast("timestamp_ntz")
    k = F.col("id")
    new_id = F.lit(int(start_id)) + k
    fresh = _ticket_fields(seed, k, "new", new_id, t, categories, agents, customer_types)
    fresh = _null_one(fresh, seed, k, TICKET_ATTRIBUTES)
    revised = uniform(seed, k, "revise") < REVISION_RATE
    rev_id = randint(1, new_id, uniform(seed, k, "revise_id"))
    rev = _ticket_fields(seed, k, "rev", rev_id, t, categories, agents, customer_types)
    base = spark.range(1, int(n) + 1)
    lines = base.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("sub"), *[fresh[c].alias(c) for c in fresh]),
            F.when(revised, F.struct(F.lit(1).alias("sub"), *[rev[c].alias(c) for c in rev])))).alias("l"),
        k.alias("k"))
    lines = lines.where(F.col("l").isNotNull())
    return lines.select((F.col("k") * 2 + F.col("l.sub")).alias("line_key"),
                        *[F.col("l")[c].alias(c) for c in fresh])


DOCUMENT_NULLABLE = ["support_category", "agent_pseudo_name", "contact_date", "interaction_status",
                     "interaction_type", "type_of_customer", "interaction_duration", "total_time",
                     "status_of_customer_incident", "solution_type", "rating"]


def _document_fields(seed: int, key: Column, tag: str, clock: Column, categories, agents, customer_types):
    u = lambda name: uniform(seed, key, f"{tag}:{name}")
    duration = randint(10, 600, u("duration"))
    days = randint(0, 1000, u("days")).cast("int")
    return {
        "support_category": choice(categories, u("category")),
        "agent_pseudo_name": choice(agents, u("agent")),
        "contact_date": F.date_format(clock - F.make_dt_interval(days), "dd/MM/yyyy HH:mm:ss"),
        "interaction_status": choice(CALL_STATUSES, u("status")),
        "interaction_type": choice(DOC_INTERACTION_TYPES, u("type")),
        "type_of_customer": choice(customer_types, u("customer")),
        "interaction_duration": duration.cast("int"),
        "total_time": (duration + randint(10, 600, u("extra"))).cast("int"),
        "status_of_customer_incident": choice(INCIDENT_STATUSES, u("incident")),
        "resolved_in_first_contact": choice(["YES", "NO"], u("resolved")),
        "solution_type": choice(SOLUTION_TYPES, u("solution")),
        "rating": randint(1, 10, u("rating")).cast("int"),
    }


def synthesize_documents(spark: SparkSession, n: int, seed: int, clock, start_serial: int, start_record: int,
                         categories: list[str], agents: list[str], customer_types: list[str]) -> DataFrame:
    """N new documents with the next serials and record ids, each possibly followed by a revision."""
    t = F.lit(clock).cast("timestamp_ntz")
    k = F.col("id")
    base = _numbered_revisions(spark, n, seed)
    record = F.lit(int(start_record)) + k
    serial = F.lit(int(start_serial)) + k + F.col("_before")
    fresh = _document_fields(seed, k, "new", t, categories, agents, customer_types)
    nulled = dict(fresh)
    hit = uniform(seed, k, "null_hit") < NULL_RATE
    pick = F.floor(uniform(seed, k, "null_pick") * len(DOCUMENT_NULLABLE)).cast("int")
    for i, name in enumerate(DOCUMENT_NULLABLE):
        nulled[name] = F.when(hit & (pick == i), F.lit(None)).otherwise(fresh[name])
    rev = _document_fields(seed, k, "rev", t, categories, agents, customer_types)
    rev_record = randint(1, record, uniform(seed, k, "revise_id"))
    new_doc = F.struct(serial.alias("serial_number"), record.alias("record_id"),
                       *[nulled[c].alias(c) for c in nulled])
    rev_doc = F.when(F.col("_rev"), F.struct((serial + 1).alias("serial_number"), rev_record.alias("record_id"),
                                             *[rev[c].alias(c) for c in rev]))
    docs = base.select(F.explode(F.array(new_doc, rev_doc)).alias("d")).where(F.col("d").isNotNull())
    return docs.select(
        F.concat_ws("-", F.col("d.serial_number").cast("string"), F.col("d.record_id").cast("string")).alias("_id"),
        F.col("d.serial_number").cast("bigint").alias("serial_number"),
        F.col("d.record_id").cast("bigint").alias("record_id"),
        F.col("d.record_id").cast("bigint").alias("interaction_id"),
        *[F.col("d")[c].alias(c) for c in fresh])


XML_NULLABLE = ["CONTACT_REGARDING", "AGENT_CODE", "DATE_OF_INTERACTION", "STATUS_OF_INTERACTION",
                "TYPE_OF_INTERACTION", "CUSTOMER_TYPE", "CONTACT_DURATION", "AFTER_CONTACT_WORK_TIME",
                "INCIDENT_STATUS", "FIRST_CONTACT_SOLVE", "SUPPORT_RATING"]


def _message_fields(seed: int, key: Column, tag: str, clock: Column, categories, agents, customer_types):
    u = lambda name: uniform(seed, key, f"{tag}:{name}")
    duration = randint(20, 600, u("duration"))
    work = randint(10, duration - 10, u("work"))
    days = randint(0, 1000, u("days")).cast("int")
    return {
        "CONTACT_REGARDING": choice(categories, u("category")),
        "AGENT_CODE": choice(agents, u("agent")),
        "DATE_OF_INTERACTION": F.date_format(clock - F.make_dt_interval(days), "yyyyMMddHHmmss"),
        "STATUS_OF_INTERACTION": choice(XML_INTERACTION_STATUSES, u("status")),
        "TYPE_OF_INTERACTION": choice(DOC_INTERACTION_TYPES, u("type")),
        "CUSTOMER_TYPE": choice(customer_types, u("customer")),
        "CONTACT_DURATION": seconds_to_hms(duration),
        "AFTER_CONTACT_WORK_TIME": seconds_to_hms(work),
        "INCIDENT_STATUS": choice(INCIDENT_STATUSES, u("incident")),
        "FIRST_CONTACT_SOLVE": choice(["TRUE", "FALSE"], u("solve")),
        "TYPE_OF_RESOLUTION": choice(SOLUTION_TYPES, u("resolution")),
        "SUPPORT_RATING": randint(1, 5, u("rating")).cast("string"),
        "TIME_STAMP": F.date_format(clock, "yyyy/MM/dd HH:mm:ss"),
    }


def record_message(fields: dict[str, Column]) -> Column:
    """One RECORD element with the fifteen children in feed order; NULL becomes an empty element."""
    return X.record_text([(e, fields[e].cast("string")) for e in XML_ELEMENTS])


def synthesize_messages(spark: SparkSession, n: int, seed: int, clock, start_serial: int, start_ident: int,
                        categories: list[str], agents: list[str], customer_types: list[str]) -> DataFrame:
    """N new records with the next serials, then revisions of about a quarter under new serials."""
    t = F.lit(clock).cast("timestamp_ntz")
    k = F.col("id")
    base = _numbered_revisions(spark, n, seed)
    ident = F.lit(int(start_ident)) + k
    fresh = _message_fields(seed, k, "new", t, categories, agents, customer_types)
    hit = uniform(seed, k, "null_hit") < NULL_RATE
    pick = F.floor(uniform(seed, k, "null_pick") * len(XML_NULLABLE)).cast("int")
    for i, name in enumerate(XML_NULLABLE):
        fresh[name] = F.when(hit & (pick == i), F.lit(None)).otherwise(fresh[name])
    rev = _message_fields(seed, k, "rev", t, categories, agents, customer_types)
    new_serial = F.lit(int(start_serial)) + k
    rev_serial = F.lit(int(start_serial) + int(n)) + F.col("_before") + 1

    def row(serial, fields):
        return F.struct(serial.alias("serial_number"), *[fields[e].cast("string").alias(e) for e in fresh])

    # The text is built of exploded fields, so that each value is drawn once however often the text needs it.
    rows = base.select(ident.alias("support_identifier"),
                       F.explode(F.array(row(new_serial, fresh), F.when(F.col("_rev"), row(rev_serial, rev)))).alias("m")).where(F.col("m").isNotNull())
    message = record_message({"SERIAL_NUMBER": F.col("m.serial_number"), "SUPPORT_IDENTIFIER": F.col("support_identifier"),
                              **{e: F.col("m")[e] for e in fresh}})
    return rows.select(F.col("m.serial_number").cast("bigint").alias("serial_number"),
                       F.col("support_identifier").cast("bigint").alias("support_identifier"),
                       message.alias("message"))
