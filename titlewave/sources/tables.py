"""Loading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, key_bounds: tuple[int, int] | None = None,
                      partition_column: str | None = None, num_partitions: int = 8,
                      properties: dict | None = None) -> DataFrame:
    """The catalog from a relational table over JDBC.

    With ``partition_column`` and ``key_bounds`` the scan is split into
    ``num_partitions`` parallel range queries; filters and column selections
    are pushed into the database query by Spark.
    """
    props = dict(properties or {})
    if partition_column and key_bounds:
        lo, hi = key_bounds
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
