"""Gapless numbers within groups of any size, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one block of a group may hold on average.
BLOCK_ROWS = 500_000


def numbered(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Number the rows of each group from 0, in a column ``name``.

    Rows are dealt by a hash of ``order`` into blocks, numbered within their block by ``order``, and
    shifted by the rows of the group's earlier blocks. ``rows`` is the table's size, which sets the number
    of blocks, so a group that holds most rows still spreads over many tasks. Equal rows may swap numbers.
    """
    blocks = max(64, -(-rows // BLOCK_ROWS))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return dealt.withColumn("_row", F.row_number().over(within)).join(starts, [group, "_block"]).withColumn(
        name, (F.col("_row") - 1 + F.col("_before")).cast("long")).drop("_block", "_row", "_before")
