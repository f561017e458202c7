"""Warehouse tables stored as Parquet, one table per ``<name>.parquet`` file or folder."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.storage import complete_folders


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table; selecting columns here lets the Parquet scan read only those."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    where: str | None = None, partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ranges of a numeric column when one is given.

    The column list and predicate are pushed into the database query; an empty result keeps the
    table's schema. Requires the database's JDBC driver on the cluster.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append rows to a relational table, committing ``batch_size`` rows per round trip."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def publish(df: DataFrame, path: str) -> str:
    """Replace a published table as a whole: write it to a new folder below ``path``, which is returned.

    Readers take the newest folder whose write is complete, so they see the earlier table until then.
    """
    folder = f"{path.rstrip('/')}/published-{time.time_ns():020d}"
    df.write.parquet(folder)
    return folder


def newest_published(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest table that was published at ``path``, if any."""
    return max(complete_folders(spark, f"{path.rstrip('/')}/published-*"), default=None)


def published_at(folder: str) -> int:
    """When the table in ``folder`` was published, in nanoseconds since 1970."""
    return int(folder.rsplit("-", 1)[1])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest table that was published at ``path``."""
    folder = newest_published(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(folder)
