"""Readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import METADATA_TABLES, SCHEMAS, MetadataTables


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, either a Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_metadata(spark: SparkSession, folder: str) -> MetadataTables:
    """Read the six metadata tables."""
    return MetadataTables(
        *(read_table(spark, folder, name) for name in METADATA_TABLES)
    )
