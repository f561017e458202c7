"""Tables kept in ranges of a whole number, so that an update reads and writes only the ranges it touches.

Each range is a partition folder, ``id_range=<n>``, with 2^``RANGE_BITS`` numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.sources.storage import exists

RANGE_BITS = 20


def id_range(number: str) -> Column:
    return F.shiftright(number, RANGE_BITS)


def touched_ranges(ids: DataFrame) -> list[int]:
    """The distinct ranges of a one-column table of numbers, a million times fewer than the numbers may be."""
    return [r[0] for r in ids.select(id_range(ids.columns[0])).distinct().collect() if r[0] is not None]


def read_ranges(spark: SparkSession, path: str, schema: T.StructType, ranges: list[int] | None = None) -> DataFrame:
    """The rows of some or all ranges; a table that was never written is empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("id_range", T.LongType())])).parquet(path)
    return (stored if ranges is None else stored.where(F.col("id_range").isin(ranges))).select(*schema.names)


def replace_ranges(rows: DataFrame, number: str, path: str) -> None:
    """Write ``rows`` in place of all that the table holds in their ranges of ``number``; other ranges stay.

    ``rows`` must not be read from the table itself, so that they can be written again after a failure.
    """
    (rows.withColumn("id_range", id_range(number)).hint("rebalance", "id_range").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(path))
