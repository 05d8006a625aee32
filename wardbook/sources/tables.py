"""Parquet model tables.

A model folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads select the declared columns in declared order, so a scan only fetches
what a plan uses (Catalyst prunes the rest) and filters reach the Parquet
reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardbook.schema import MODEL_TABLES, SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of ``table``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def _as_found(df: DataFrame, table: str) -> DataFrame:
    """``conform``, but amounts wider than declared keep their type, for the audits to count and the load to reject."""
    types = dict(df.dtypes)
    return df.select(
        [
            F.col(f.name)
            if isinstance(f.dataType, DecimalType) and types[f.name].startswith("decimal")
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table].fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One model table from a folder of ``<table>.parquet`` datasets."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
    return _as_found(df, table) if table in SCHEMAS else df


def read_model(spark: SparkSession, tables_dir: str, tables: Iterable[str] = MODEL_TABLES) -> dict[str, DataFrame]:
    """Several model tables by name."""
    return {t: read_table(spark, tables_dir, t) for t in tables}
