"""Appending extracted rows to raw tables with new unique ids above the current maximum.

``commit_rows`` adds rows to several tables at once: they are written to a new version, which
``with_committed`` reads only after all of them are complete.  A run that fails adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.operators.sequence import with_sequence
from menulake.sources.publish import publish_tables, published_folders
from menulake.sources.tables import write_parquet


def number_after_max(new_rows: DataFrame, existing: DataFrame, order: list[Column]) -> DataFrame:
    """``new_rows`` with ``id`` numbered max(existing id)+1, +2, … in ``order``."""
    current = existing.agg(F.max("id")).first()[0] or 0
    return with_sequence(new_rows, order, name="id", start=current + 1)


def with_appended(table: DataFrame, target: str | None, name: str) -> DataFrame:
    """``table`` and the rows that earlier runs appended under ``target``; without a target, ``table`` alone."""
    if target is None:
        return table
    spark, columns = table.sparkSession, table.columns
    empty = spark.createDataFrame([], table.schema)
    append_rows(empty, columns, f"{target}/{name}")  # the folder exists from the first run on
    return table.unionByName(spark.read.schema(table.schema).parquet(f"{target}/{name}"))


def append_rows(rows: DataFrame, columns: list[str], target: str) -> str:
    """Append ``rows`` (projected to the raw table's ``columns``) as new Parquet files under ``target``."""
    return write_parquet(rows.select(*columns), target, mode="append")


def commit_rows(log: str, rows: dict[str, DataFrame]) -> None:
    """Add ``rows`` to the tables they are named for, all together, in the log folder ``log``."""
    publish_tables(next(iter(rows.values())).sparkSession, log, rows)


def with_committed(table: DataFrame, log: str, name: str) -> DataFrame:
    """``table`` and all rows committed for it under its ``name``."""
    folders = published_folders(table.sparkSession, log, name)
    if not folders:
        return table
    return table.unionByName(table.sparkSession.read.schema(table.schema).parquet(*folders))
