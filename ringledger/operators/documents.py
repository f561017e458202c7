"""Document collection operators: last-write-wins upsert, latest revision per interaction, marks.

A collection is a DataFrame of documents keyed by ``_id`` (``<serial>-<record id>``). Writes are
applied by keeping, per ``_id``, the write with the greatest ``written_at``; identical replayed
writes collapse. Reductions are max-over-struct aggregations, partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.common import latest_per_key
from ringledger.schemas import DOCUMENT_COLUMNS

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def apply_writes(writes: DataFrame, collection: DataFrame | None = None) -> DataFrame:
    """One document per _id: all fields of the latest write, NULLs included."""
    rows = writes.select(*DOCUMENT_COLUMNS)
    if collection is not None:
        rows = collection.select(*DOCUMENT_COLUMNS).unionByName(rows)
    rest = [c for c in DOCUMENT_COLUMNS if c != "_id"]
    return latest_per_key(rows, ["_id"], ["written_at"], rest).select(*DOCUMENT_COLUMNS)


def write_collection(collection: DataFrame, path: str) -> None:
    """Export the collection as JSON lines, writing NULL fields explicitly."""
    (collection.select(*DOCUMENT_COLUMNS).write.mode("errorifexists")
     .options(ignoreNullFields="false", timestampNTZFormat=NTZ_FORMAT).json(path))


def latest_revision(collection: DataFrame) -> DataFrame:
    """Per record_id, the document with the highest serial, and how many documents share it."""
    fields = [c for c in DOCUMENT_COLUMNS if c not in ("record_id", "serial_number", "written_at",
                                                       "interaction_id")]
    best = F.max(F.struct("serial_number", *fields)).alias("_b")
    agg = collection.groupBy("record_id").agg(best, F.count(F.lit(1)).cast("bigint").alias("revisions"))
    content = [c for c in fields if c != "_id"]
    return agg.select("record_id", F.col("_b._id").alias("_id"), F.col("_b.serial_number").alias("serial_number"),
                      "revisions", *[F.col("_b")[c].alias(c) for c in content])


def top_marks(collection: DataFrame) -> DataFrame:
    """Highest serial number and record id, taken independently; 0 and 0 when empty."""
    return collection.agg(
        F.coalesce(F.max("serial_number"), F.lit(0)).cast("bigint").alias("max_serial_number"),
        F.coalesce(F.max("record_id"), F.lit(0)).cast("bigint").alias("max_record_id"))
