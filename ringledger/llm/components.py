"""Connected components of a graph of links, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.session import scratch_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back: lineage ends here."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote to the scratch folder and no longer reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b, of one ordered type) with the smallest node it reaches.

    Returns node, component. Each round hooks every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until every node hangs on its component's smallest node;
    the number of rounds grows with the logarithm of the longest chain. Minima are combined in each task
    before the shuffle. Links with a null end are ignored; a link of a node to itself keeps the node.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.unionAll(least.select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*").distinct()
        edges = staged(smaller, "links")
        rows, nodes, targets, roots = edges.agg(
            F.count("*"), F.count_distinct("a"), F.count_distinct("b"), F.count_if(F.col("a") == F.col("b"))).first()
        if rows == nodes and targets == roots:  # every node has one link, and it leads to a root
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
