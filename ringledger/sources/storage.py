"""Questions to the shared file system, whichever it is: what exists and what is complete.

Spark's own Hadoop file system client answers, so paths may lie in any store that Spark can use.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _file_system(spark, path)
    return system.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    system, place = _file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern that a finished Spark write has marked as complete."""
    system, place = _file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in system.globStatus(place) or [])


def name_files(spark: SparkSession, staged: str, folder: str, modified: dict[str, int]) -> None:
    """Move the one file of each ``<column>=<name>`` folder that Spark wrote below ``staged`` to ``folder/<name>``.

    A move is a single step, so a file has its final name only once it is whole. ``modified`` may give
    modification times in milliseconds.
    """
    system, place = _file_system(spark, f"{staged}/*=*/part-*")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for part in system.globStatus(place) or []:
        name = unquote(part.getPath().getParent().getName().split("=", 1)[1])
        target = path(folder, name)
        if system.exists(target) or not system.rename(part.getPath(), target):
            raise FileExistsError(f"{folder} has a file {name} already")
        if modified.get(name):
            system.setTimes(target, modified[name], -1)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote and no longer needs."""
    system, place = _file_system(spark, folder)
    system.delete(place, True)
