"""Small building blocks shared by operators: skew-proof latest-per-key and lookup join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as a max over a struct rather than a ranked window, so the aggregate is computed
    partially on the map side: a key holding a third of all rows is reduced in every task before
    the shuffle instead of landing whole in one task.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in columns])


def lookup_side(df: DataFrame) -> DataFrame:
    """The small side of a lookup join, left to the planner's size check.

    Spark broadcasts a join side only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks that with the
    runtime size of a shuffled side. Dimension tables fall under it; if one ever grows past it,
    the join turns into a shuffle join instead of an oversized broadcast.
    """
    return df
