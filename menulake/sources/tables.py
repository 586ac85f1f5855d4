"""Reading the lake's Parquet tables and writing job outputs.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``.  Reads
name their columns so Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` in the lake folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the lake folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Snappy Parquet at ``path`` and return the path."""
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, cutting the lineage there."""
    write_parquet(df, path, mode)
    return df.sparkSession.read.parquet(path)
