"""Stored result tables.

A stored table is a Parquet folder ``<location>/<name>``.  Storing replaces the
folder's earlier contents through Spark's overwrite save mode (nothing is
appended), and readers get the table back as Spark reads it from storage, so
later steps start from stored data rather than from the whole upstream plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import shuffle_partitions


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def store_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``location``, replacing it, and read it back."""
    if partition_by:
        # Rows of one folder value are brought together (few files per folder),
        # and adaptive execution splits a large value into several tasks.
        df = df.hint("rebalance", *partition_by)
    # Static: replacing a partitioned table drops the partitions that the new rows lack, whatever the session's mode.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = table_path(location, name)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_bucketed(df: DataFrame, location: str, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` in sorted buckets by ``key``, so that joins and groupings on the key need no shuffle of it.

    Tables that are joined should have equally many buckets, by default the session's shuffle width.  The files lie
    at ``<location>/<name>``.  Spark keeps the bucketing in its catalog, under a name made from that path, so read the
    table with :func:`read_bucketed`; a plain read of the files gives the same rows without their buckets.
    """
    spark = df.sparkSession
    count = buckets or shuffle_partitions(spark)
    # Brought together by bucket first, so that each bucket is one file.
    writer = df.repartition(count, key).write.mode("overwrite").option("path", table_path(location, name))
    writer.format("parquet").bucketBy(count, key).sortBy(key).saveAsTable(_catalog_name(location, name))
    return read_bucketed(spark, location, name)


def read_bucketed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table stored by :func:`store_bucketed` in this catalog."""
    return spark.table(_catalog_name(location, name))


def _catalog_name(location: str, name: str) -> str:
    return f"{name}_{hashlib.sha256(table_path(location, name).encode()).hexdigest()[:16]}"


def store_states(spark: SparkSession, location: str, earlier: list[str]) -> None:
    """Note at ``location`` which earlier states it builds on, latest first.  Do this last: it completes the state."""
    known = F.array(*map(F.lit, earlier)).cast("array<string>").alias("states")
    store_table(spark.range(1).select(known), location, "earlier")


def read_states(spark: SparkSession, location: str) -> list[str]:
    """``location`` and the earlier states that it builds on, latest first."""
    return [location, *spark.read.schema("states array<string>").parquet(table_path(location, "earlier")).first().states]


def read_stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))
