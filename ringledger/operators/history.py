"""Type-2 fact history: current versions, snapshots, version numbering, closings and checks.

A key is (source_id, source_system_identifier). A key gains at most one version per load, so a
key's versions are bounded by the number of loads; per-key windows below are bounded by that and
never by the size of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.text import seconds_between
from ringledger.operators.common import latest_per_key
from ringledger.schemas import FACT_ATTRIBUTES, FACT_COLUMNS, FACT_OPEN_END

KEY = ["source_id", "source_system_identifier"]


def open_end():
    return F.lit(FACT_OPEN_END).cast("timestamp_ntz")


def current_versions(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each key's active version with the highest csd_id (dirty keys may have several active)."""
    columns = columns or FACT_COLUMNS
    rest = [c for c in columns if c not in KEY]
    active = facts.where(F.col("active_flag") == 1)
    latest = latest_per_key(active, KEY, ["csd_id"], rest)
    return latest.select(*columns)


def snapshot_as_of(facts: DataFrame, at) -> DataFrame:
    """The fact table as it stood at ``at``: per key the version valid then, highest csd_id on ties."""
    t = F.lit(at).cast("timestamp_ntz")
    valid = facts.where((F.col("start_date") <= t) & (t < F.col("end_date")))
    rest = [c for c in FACT_COLUMNS if c not in KEY]
    return latest_per_key(valid, KEY, ["csd_id"], rest).select(*FACT_COLUMNS)


def version_history(facts: DataFrame) -> DataFrame:
    """Number each key's versions by start, then csd_id; validity length and content changes."""
    w = Window.partitionBy(*KEY).orderBy("start_date", "csd_id")
    previous_hash = F.lag("source_hash_key").over(w)
    is_open = F.col("end_date") == open_end()
    return facts.select(
        "csd_id", "source_system_identifier",
        F.row_number().over(w).cast("int").alias("version_number"),
        F.count(F.lit(1)).over(Window.partitionBy(*KEY)).cast("int").alias("versions"),
        "start_date", "end_date",
        is_open.alias("open"),
        F.when(~is_open, seconds_between("start_date", "end_date")).cast("bigint").alias("valid_seconds"),
        F.when(F.row_number().over(w) == 1, F.lit(True))
        .otherwise(~previous_hash.eqNullSafe(F.col("source_hash_key"))).alias("hash_changed"),
    )


def close_versions(routed: DataFrame, facts: DataFrame, source_id: int, load_time) -> DataFrame:
    """Every active version of an updated key is closed at the load time; nothing else changes."""
    updated = routed.where(F.col("router_group") == "UPDATE").select("source_system_identifier")
    active = facts.where((F.col("source_id") == F.lit(source_id)) & (F.col("active_flag") == 1))
    closed = active.join(updated, "source_system_identifier", "left_semi")
    return closed.select("csd_id", "source_system_identifier", F.lit(0).alias("active_flag"),
                         "start_date", F.lit(load_time).cast("timestamp_ntz").alias("end_date"))


def history_integrity(facts: DataFrame) -> DataFrame:
    """Keys whose history breaks the type-2 rules, one row per key and issue."""
    w = Window.partitionBy(*KEY).orderBy("start_date", "csd_id")
    nxt = F.lead("start_date").over(w)
    opened = F.col("end_date") == open_end()
    per_version = facts.select(
        *KEY, "active_flag", "start_date", "end_date",
        nxt.alias("_next_start"),
        (((F.col("active_flag") == 1) & ~opened) | ((F.col("active_flag") == 0) & opened)).alias("_bad_end"))
    per_key = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("active_flag") == 1).alias("_active"),
        F.count_if(F.col("end_date") > F.col("_next_start")).alias("_overlap"),
        F.count_if(F.col("end_date") < F.col("_next_start")).alias("_gap"),
        F.count_if(F.col("_bad_end")).alias("_bad_end"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("_backwards"))
    issues = F.array_compact(F.array(
        F.when(F.col("_active") > 1, F.lit("several_active")),
        F.when(F.col("_active") == 0, F.lit("no_active")),
        F.when(F.col("_overlap") > 0, F.lit("overlap")),
        F.when(F.col("_gap") > 0, F.lit("gap")),
        F.when(F.col("_bad_end") > 0, F.lit("bad_open_end")),
        F.when(F.col("_backwards") > 0, F.lit("backwards"))))
    return per_key.select(*KEY, F.explode(issues).alias("issue"),
                          F.col("versions").cast("bigint").alias("versions"))


def repaired_history(facts: DataFrame) -> DataFrame:
    """Every version with the flag and end date that its place in the history asks for.

    A key's versions follow each other by start date, then csd_id: each ends where the next one starts, and
    the last one is active and open. No version is added, merged or removed.
    """
    following = F.lead("start_date").over(Window.partitionBy(*KEY).orderBy("start_date", "csd_id"))
    return facts.withColumn("_next", following).select(*[
        {"active_flag": F.col("_next").isNull().cast("int").alias("active_flag"),
         "end_date": F.coalesce("_next", open_end()).alias("end_date")}.get(c, F.col(c)) for c in FACT_COLUMNS])


def revision_versions(revisions: DataFrame, key: list[str], serial: str) -> DataFrame:
    """Add to each revision whether it is a version (``changed``), and a version's start_date, end_date and active_flag.

    Revisions of one ``key`` are ordered by ``serial``; one with the same hash as the revision before it is no
    version. A version starts at the latest ``time_stamp`` so far, so that intervals never run backwards (NULL while
    none is known), and ends where the next one starts. The windows have growing frames, which take linear time.
    """
    forward = Window.partitionBy(*key).orderBy(serial)
    changed = ~F.lag("source_hash_key").over(forward).eqNullSafe(F.col("source_hash_key"))
    started = revisions.withColumns({"changed": changed, "start_date": F.max("time_stamp").over(forward)})
    later = Window.partitionBy(*key).orderBy(F.desc(serial)).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("changed"), F.struct("start_date")), ignorenulls=True).over(later)
    return started.withColumn("_next", following).withColumns({
        "active_flag": F.col("_next").isNull().cast("int"),
        "end_date": F.when(F.col("_next").isNull(), open_end()).otherwise(F.col("_next.start_date"))}).drop("_next")


def load_reconciliation(load_runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Recorded insert/update counts of successful loads against the versions they left."""
    w = Window.partitionBy(*KEY).orderBy("start_date", "csd_id")
    first = F.row_number().over(w) == 1
    per_load = (facts.select("data_load_id", first.alias("_first"))
                .groupBy("data_load_id")
                .agg(F.count(F.lit(1)).alias("versions_written"),
                     F.count_if("_first").alias("first_versions")))
    runs = load_runs.where(F.col("load_status") == "SUCCESS").select(
        "data_load_id", F.col("insert_count").alias("recorded_insert"),
        F.col("update_count").alias("recorded_update"))
    joined = runs.join(per_load, "data_load_id", "left")
    written = F.coalesce("versions_written", F.lit(0)).cast("bigint")
    first_v = F.coalesce("first_versions", F.lit(0)).cast("bigint")
    later = written - first_v
    matches = F.coalesce((F.col("recorded_insert") == first_v) & (F.col("recorded_update") == later),
                         F.lit(False))
    return joined.select("data_load_id", written.alias("versions_written"),
                         first_v.alias("first_versions"), later.alias("later_versions"),
                         "recorded_insert", "recorded_update", matches.alias("matches"))


def update_field_changes(conformed: DataFrame, facts: DataFrame) -> DataFrame:
    """For each updated ticket, the conformed attributes that differ from its matched version."""
    updates = conformed.where(F.col("router_group") == "UPDATE")
    old = facts.select(F.col("csd_id").alias("historic_csd_id"),
                       *[F.col(c).alias("_old_" + c) for c in FACT_ATTRIBUTES])
    joined = updates.join(old, "historic_csd_id")
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"),
                               F.col("_old_" + c).cast("string").alias("old_value"),
                               F.col(c).cast("string").alias("new_value"),
                               (~F.col("_old_" + c).eqNullSafe(F.col(c))).alias("differs"))
                      for c in FACT_ATTRIBUTES])
    exploded = joined.select("source_system_identifier", F.explode(pairs).alias("p"))
    return (exploded.where(F.col("p.differs"))
            .select("source_system_identifier", "p.attribute", "p.old_value", "p.new_value"))
