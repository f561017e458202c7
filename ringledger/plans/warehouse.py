"""The warehouse: the stored tables plus what loads added since, one partition of changes for each load.

Parquet files cannot be updated in place, so a load never rewrites the fact table. It writes its new
versions and its closings (csd_id, end date) together into its own partition of ``fact_changes``; a retry
replaces that partition. Every change of a run's state adds a row to ``load_audit``. The SUCCESS row carries
the highest loaded file number, so facts and mark become visible at once: readers take the changes of
successful loads only. Loads that run at the same time need a table format with transactions instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.operators.common import latest_per_key
from ringledger.schemas import FACT_COLUMNS, FACT_SCHEMA, LOAD_RUN_COLUMNS, LOAD_RUN_SCHEMA
from ringledger.sources.storage import exists
from ringledger.sources.tables import newest_published, publish, published_at, read_table

AUDIT_EVENT_SCHEMA = T.StructType(list(LOAD_RUN_SCHEMA.fields) + [
    T.StructField("source_id", T.LongType()),
    T.StructField("highest_file_id", T.LongType()),
    T.StructField("event_seq", T.LongType()),
])

#: Rows of the changes, by ``change``: a new "version" in full, a "closure" with csd_id and end_date, or a
#: "repair" with csd_id, the dimension ids that were missing and the new is_valid_data. ``load`` is the partition.
REPAIRED = ["agent_id", "support_area_id", "customer_type_id", "is_valid_data"]
CHANGE_SCHEMA = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("change", T.StringType()), T.StructField("load", T.LongType())])


class Warehouse:
    """Views over the base tables in ``base_folder`` and what loads wrote under ``root``."""

    def __init__(self, spark: SparkSession, base_folder: str, root: str):
        self.spark = spark
        self.base = base_folder
        self.root = root.rstrip("/")
        self.changes_path = f"{self.root}/fact_changes"
        self.facts_path = f"{self.root}/facts"
        self.audit_path = f"{self.root}/load_audit"

    def audit_events(self) -> DataFrame:
        if not exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], AUDIT_EVENT_SCHEMA)
        return self.spark.read.schema(AUDIT_EVENT_SCHEMA).parquet(self.audit_path)

    def load_runs(self) -> DataFrame:
        """The audit table: one row per load id, with its latest state."""
        base = read_table(self.spark, self.base, "load_runs", LOAD_RUN_COLUMNS).select(
            *LOAD_RUN_COLUMNS, *[F.lit(None).cast("bigint").alias(c) for c in ("source_id", "highest_file_id")],
            F.lit(0).cast("bigint").alias("event_seq"))
        rest = [c for c in AUDIT_EVENT_SCHEMA.fieldNames() if c != "data_load_id"]
        return latest_per_key(base.unionByName(self.audit_events()), ["data_load_id"], ["event_seq"], rest)

    def write_event(self, row: dict) -> None:
        """Record a run's new state."""
        self.write_events([row])

    def write_events(self, rows: list[dict]) -> None:
        """Record new states of runs, in this order. They become visible together, as one file."""
        now = time.time_ns() // 1000
        values = [row | {"event_seq": now + i} for i, row in enumerate(rows)]
        ordered = [[v.get(name) for name in AUDIT_EVENT_SCHEMA.fieldNames()] for v in values]
        self.spark.createDataFrame(ordered, AUDIT_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def write_changes(self, changes: DataFrame) -> None:
        """Write the changes of the loads in column ``load``, replacing what earlier attempts of these loads left.

        Columns that ``changes`` lacks are NULL. Rows are brought together by load first, so that a load has few files.
        """
        columns = [F.col(f.name) if f.name in changes.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA]
        (changes.select(*columns).hint("rebalance", "load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(self.changes_path))

    def changes(self, loads: list[int]) -> DataFrame:
        """What these loads wrote; only their partitions are read."""
        if not exists(self.spark, self.changes_path):
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes_path).where(F.col("load").isin(loads))

    def facts(self, runs: list | None = None) -> DataFrame:
        """The fact table as successful loads left it: stored and new versions, with closings applied.

        ``runs`` may pass already collected audit rows (a small control table).
        """
        base, since = self._stored_facts()
        if runs is None:
            runs = self.load_runs().collect() if exists(self.spark, self.audit_path) else []
        loads = [r["data_load_id"] for r in runs if r["load_status"] == "SUCCESS" and r["source_id"] is not None
                 and r["upsert_count"] and r["event_seq"] > since]
        if not loads:
            return base
        changes = self.changes(loads)
        versions = base.unionByName(changes.where("change = 'version'").select(*FACT_COLUMNS))
        later = changes.where("change <> 'version'").groupBy(F.col("csd_id").alias("_id")).agg(
            F.max("end_date").alias("_end"), *[F.max(c).alias(f"_{c}") for c in REPAIRED])
        joined = versions.join(later, versions["csd_id"] == later["_id"], "left")
        now = {"active_flag": F.when(F.col("_end").isNotNull(), 0).otherwise(F.col("active_flag")), "end_date": F.coalesce("_end", "end_date"),
               "is_valid_data": F.greatest("is_valid_data", "_is_valid_data")}
        now |= {c: F.coalesce(c, f"_{c}") for c in REPAIRED if c != "is_valid_data"}
        return joined.select(*[now.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])

    def _stored_facts(self) -> tuple[DataFrame, int]:
        """The fact table as last stored whole, and when that was: later loads come on top of it."""
        folder = newest_published(self.spark, self.facts_path)
        if folder is None:
            return read_table(self.spark, self.base, "interaction_versions", FACT_COLUMNS), 0
        return self.spark.read.schema(FACT_SCHEMA).parquet(folder), published_at(folder) // 1000

    def replace_facts(self, facts: DataFrame) -> None:
        """Store ``facts`` in place of the whole fact table. No load may run meanwhile."""
        publish(facts.select(*FACT_COLUMNS), self.facts_path)

    def dimension(self, table: str) -> DataFrame:
        """A dimension table with the rows added since."""
        base = read_table(self.spark, self.base, table)
        added = f"{self.root}/{table}"
        return base.unionByName(self.spark.read.schema(base.schema).parquet(added)) if exists(self.spark, added) else base

    def add_dimension_rows(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{table}")

    def sources(self, runs: list | None = None) -> DataFrame:
        """The source registry with each source's mark raised to its highest committed file.

        ``runs`` may pass already collected audit rows (a small control table) to avoid a re-read.
        """
        base = read_table(self.spark, self.base, "feed_sources")
        if runs is None:
            runs = self.load_runs().collect()
        loaded: dict[int, int] = {}
        for r in runs:
            if r["load_status"] == "SUCCESS" and r["highest_file_id"] is not None and r["source_id"] is not None:
                sid = int(r["source_id"])
                loaded[sid] = max(loaded.get(sid, 0), int(r["highest_file_id"]))
        if not loaded:
            return base
        marks = self.spark.createDataFrame(list(loaded.items()), "source_id long, _loaded long")
        joined = base.join(F.broadcast(marks), "source_id", "left")
        mark = F.when(F.col("_loaded").isNull(), F.col("last_loaded_record_id")).otherwise(
            F.greatest(F.coalesce("last_loaded_record_id", F.lit(0)), F.col("_loaded")))
        return joined.select(*[mark.cast("bigint").alias(c) if c == "last_loaded_record_id" else F.col(c)
                               for c in base.columns])
