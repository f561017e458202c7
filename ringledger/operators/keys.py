"""Dense surrogate keys without a single-task global window.

Rows are staged once with ``monotonically_increasing_id`` (partition index in the high bits, the
position in the partition in the low bits) and checkpointed, so the ids are stable. A per-partition
count table - one row per partition, a proven small size - gives each partition its offset, and
every row's key is ``start + offset + position + 1``. Keys are exactly start+1 .. start+n whatever
the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.session import checkpoint_root


def stage_positions(df: DataFrame, group: str | None = None) -> DataFrame:
    """Checkpoint the rows with their position (``_mid``); with ``group``, each partition sorted by it.

    The local sort (no shuffle) makes a group's rows consecutive inside every partition, so any
    group's rows can later be numbered densely from the staged positions alone.
    """
    checkpoint_root(df.sparkSession)
    source = df.sortWithinPartitions(group) if group else df
    return source.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)


def ids_from_positions(staged: DataFrame, start: int, id_col: str, group: str | None = None) -> DataFrame:
    """Dense keys start+1 .. start+n over staged rows (or a filter of whole groups of them)."""
    part = F.shiftright(F.col("_mid"), 33)
    gcols = [group] if group else []
    counts = staged.groupBy(*gcols, part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per (group, partition): small enough for a single ordered window and a broadcast.
    before = F.sum("_n").over(Window.orderBy(*gcols, "_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*gcols, "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    cond = part == F.col("_part")
    if group:
        offsets = offsets.withColumnRenamed(group, "_grp")
        cond = cond & (F.col(group) == F.col("_grp"))
    joined = staged.join(F.broadcast(offsets), cond)
    key = F.lit(int(start)) + F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    columns = [c for c in staged.columns if c != "_mid"]
    return joined.select(key.cast("bigint").alias(id_col), *columns)


def assign_dense_ids(df: DataFrame, start: int, id_col: str, group: str | None = None) -> DataFrame:
    """Keys start+1 .. start+n; with ``group``, all rows of a lower group value get lower keys."""
    return ids_from_positions(stage_positions(df, group), start, id_col, group)
