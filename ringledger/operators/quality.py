"""Data-quality reports: schema rule violations, null profiles, revision rates, feed marks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions import xml as X
from ringledger.operators.common import lookup_side
from ringledger.schemas import DOCUMENT_COLUMNS, TICKET_FIELDS, XML_ELEMENTS

# Columns the warehouse schema declares NOT NULL, per table.
REQUIRED_COLUMNS = {
    "feed_sources": ["source_id", "source_name", "source_file_type", "dataload_strategy",
                     "active_flag", "start_date", "end_date"],
    "support_areas": ["support_area_id", "support_area_name", "source_id", "active_flag",
                      "start_date", "end_date"],
    "customer_types": ["customer_type_id", "customer_type_name", "source_id", "active_flag",
                       "start_date", "end_date"],
    "agents": ["agent_id", "first_name", "last_name", "pseudo_code", "source_id", "active_flag",
               "start_date", "end_date"],
    "load_runs": ["data_load_id", "load_status", "load_start_date"],
    "interaction_versions": ["csd_id", "source_id", "source_system_identifier", "source_hash_key",
                             "data_load_id", "is_valid_data", "active_flag", "start_date", "end_date"],
}
# Natural keys that must be unique (NULLs exempt).
UNIQUE_COLUMNS = {"feed_sources": ["source_name"], "agents": ["pseudo_code"], "load_runs": ["dag_id"]}
# Reference columns and the table holding their parent key.
FOREIGN_KEYS = {"source_id": "feed_sources", "agent_id": "agents", "support_area_id": "support_areas",
                "customer_type_id": "customer_types", "data_load_id": "load_runs"}
MAX_TEXT_LENGTH = 255

_RESULT = ["table_name", "rule", "column_name", "row_key", "violations"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking key, uniqueness, not-null, length and reference rules, grouped by value.

    Each table is scanned once for the row-level rules (every failing rule of a row becomes one
    exploded entry, then one aggregation), and once for the key rules (one aggregation over
    (column, value) pairs). Parent keys for references are small dimension and audit tables.
    """
    parts = []
    for name, df in tables.items():
        pk = df.columns[0]
        checked = df
        checks = []
        for col in REQUIRED_COLUMNS.get(name, []):
            if col in df.columns:
                checks.append(F.when(F.col(col).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                                   F.lit(col).alias("column_name"))))
        for field in df.schema.fields:
            if isinstance(field.dataType, T.StringType) and field.name != "description":
                checks.append(F.when(F.length(field.name) > MAX_TEXT_LENGTH,
                                     F.struct(F.lit("length").alias("rule"), F.lit(field.name).alias("column_name"))))
        for col, parent in FOREIGN_KEYS.items():
            if col not in df.columns or parent not in tables or (name == parent and col == pk):
                continue
            parent_df = tables[parent]
            flag = f"_has_{col}"
            parent_keys = (parent_df.select(F.col(parent_df.columns[0]).alias(f"_pk_{col}"))
                           .where(F.col(f"_pk_{col}").isNotNull()).distinct()
                           .withColumn(flag, F.lit(True)))
            checked = checked.join(lookup_side(parent_keys), F.col(col) == F.col(f"_pk_{col}"), "left")
            checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(),
                                 F.struct(F.lit("fk").alias("rule"), F.lit(col).alias("column_name"))))
        failing = checked.select(F.col(pk).cast("string").alias("row_key"),
                                 F.explode(F.array_compact(F.array(*checks))).alias("v"))
        parts.append(failing.groupBy("v.rule", "v.column_name", "row_key")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), "rule", "column_name", "row_key", "violations"))

        key_cols = [("pk", pk)] + [("unique", c) for c in UNIQUE_COLUMNS.get(name, [])]
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("row_key")) for rule, c in key_cols])).alias("v"))
        keys = pairs.groupBy("v.rule", "v.column_name", "v.row_key").agg(F.count(F.lit(1)).alias("_n"))
        bad = (F.col("_n") > 1) & F.col("row_key").isNotNull() | (F.col("rule") == "pk") & F.col("row_key").isNull()
        parts.append(keys.where(bad).select(F.lit(name).alias("table_name"), "rule", "column_name", "row_key",
                                            F.col("_n").cast("bigint").alias("violations")))
    return _union(parts).select(*_RESULT)


def _profile(df: DataFrame, feed: str, fields: dict[str, F.Column]) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(f) for f, c in fields.items()])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("bigint").alias("missing"))
                      for f in fields])
    rows = agg.select("_n", F.explode(pairs).alias("p"))
    share = F.when(F.col("_n") > 0, F.col("p.missing") / F.col("_n")).otherwise(F.lit(0.0))
    return rows.select(F.lit(feed).alias("feed"), "p.field", F.col("_n").cast("bigint").alias("records"),
                       "p.missing", share.cast("double").alias("missing_share"))


def field_null_profile(feed_lines: DataFrame, collection: DataFrame, decoded_keyed: DataFrame) -> DataFrame:
    """Missing values per field of each raw feed.

    ``feed_lines``: distinct delivery lines; ``collection``: the document collection;
    ``decoded_keyed``: distinct messages with a usable archive id and their ``payload``.
    """
    csv = _profile(feed_lines, "CSV", {f: F.col(f).isNull() for f in TICKET_FIELDS})
    doc_fields = [c for c in DOCUMENT_COLUMNS if c not in ("_id", "written_at")]
    json = _profile(collection, "JSON", {f: F.col(f).isNull() for f in doc_fields})
    parsed = decoded_keyed.withColumn("_x", X.parse_record(F.col("payload"), XML_ELEMENTS))
    xml = _profile(parsed, "XML", {e.lower(): X.text_or_null(F.col("_x"), e).isNull() for e in XML_ELEMENTS})
    return csv.unionByName(json).unionByName(xml)


def _rate(feed: str, rows: DataFrame, key: str, absent: int | None = None) -> DataFrame:
    """Revised ids of one feed; every row counts as a record, also one whose id is null or ``absent``."""
    per_id = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.col(key).isNotNull() if absent is None else F.col(key) != absent
    per_id = per_id.withColumn("_n", F.when(known, F.col("_rows")))
    agg = per_id.agg(F.count("_n").cast("bigint").alias("business_ids"),
                     F.count_if(F.col("_n") >= 2).cast("bigint").alias("revised_ids"),
                     F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("records"))
    share = F.when(F.col("business_ids") > 0, F.col("revised_ids") / F.col("business_ids")).otherwise(F.lit(0.0))
    return agg.select(F.lit(feed).alias("feed"), "business_ids", "revised_ids",
                      share.cast("double").alias("revised_share"), "records")


def revision_rate_by_feed(ticket_scan: DataFrame, collection: DataFrame, archive: DataFrame) -> DataFrame:
    csv = _rate("CSV", ticket_scan, "ticket_identifier")
    json = _rate("JSON", collection, "record_id")
    xml = _rate("XML", archive, "stream_record_id", 0)
    return csv.unionByName(json).unionByName(xml)


def high_water_marks(ticket_scan: DataFrame, keyed_messages: DataFrame) -> DataFrame:
    """Highest feed file number, ticket id and archived serial; each 0 over an empty input."""
    nothing = F.lit(None).cast("bigint")
    lines = ticket_scan.select(F.col("file_number").cast("bigint").alias("f"),
                               F.col("ticket_identifier").cast("bigint").alias("t"), nothing.alias("s"))
    serials = keyed_messages.select(nothing.alias("f"), nothing.alias("t"),
                                    F.col("archive_id").cast("bigint").alias("s"))
    return lines.unionByName(serials).agg(
        F.coalesce(F.max("f"), F.lit(0)).cast("bigint").alias("max_file_number"),
        F.coalesce(F.max("t"), F.lit(0)).cast("bigint").alias("max_ticket_id"),
        F.coalesce(F.max("s"), F.lit(0)).cast("bigint").alias("max_archive_id"))


def distinct_tickets_daily(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ticket ids per call day (HyperLogLog++, ~1% relative error)."""
    keyed = cleaned.where(F.col("ticket_identifier").isNotNull())
    return keyed.groupBy(F.to_date("interaction_date").alias("call_day")).agg(
        F.approx_count_distinct("ticket_identifier", rsd).cast("double").alias("approx_tickets"))


def sequence_gaps(numbers: DataFrame, block_bits: int = 20) -> DataFrame:
    """Unbroken runs of missing numbers between the lowest and highest ``number`` of each ``source_id``.

    Repeats don't matter. Neighbours are compared inside blocks of 2^``block_bits`` numbers; what lies between two
    blocks comes from their ends, a table with a row per block. So no task needs a source's whole sequence.
    """
    known = numbers.where("number is not null").distinct().withColumn("block", F.shiftright("number", block_bits))
    inside = known.select("source_id", "number", F.lead("number").over(Window.partitionBy("source_id", "block").orderBy("number")).alias("next"))
    ends = known.groupBy("source_id", "block").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    between = ends.select("source_id", F.col("high").alias("number"), F.lead("low").over(Window.partitionBy("source_id").orderBy("block")).alias("next"))
    return inside.unionAll(between).where("next > number + 1").select(
        "source_id", (F.col("number") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("number") - 1).alias("missing"))
