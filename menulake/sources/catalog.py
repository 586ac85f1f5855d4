"""The table catalog: raw tables are looked up by name, as jobs on a shared lake do.

Tables are external Parquet tables in databases this library creates (located under the
shared checkpoint folder).  Registering a name again re-points it; only external tables are
ever dropped for that, and dropping an external table never deletes its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menulake.sources.tables import table_path
from menulake.workspace import job_folder

RAW_TABLES = ("restaurant_info", "food_items", "reviews")
RAW_DATABASE = "menulake_raw"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` (located under the shared checkpoint folder) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{job_folder(spark, 'catalog')}/{database}.db'")


def _drop_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise RuntimeError(f"{name} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")


def register_table(spark: SparkSession, name: str, path: str, database: str = RAW_DATABASE) -> None:
    """Make the Parquet folder ``path`` queryable as ``database.name``, discovering its schema."""
    ensure_database(spark, database)
    full = f"{database}.{name}"
    _drop_external(spark, full)
    spark.catalog.createTable(full, path=path, source="parquet")


def refresh(spark: SparkSession, name: str, database: str = RAW_DATABASE) -> None:
    """Pick up files added to a registered table since it was last read."""
    spark.catalog.refreshTable(f"{database}.{name}")


def register_lake(spark: SparkSession, data_dir: str, tables=RAW_TABLES, database: str = RAW_DATABASE) -> None:
    """Register the raw tables of the lake folder ``data_dir`` under their own names."""
    for t in tables:
        register_table(spark, t, table_path(data_dir, t), database)


def catalog_table(spark: SparkSession, name: str, database: str = RAW_DATABASE) -> DataFrame:
    """Load a registered table by name."""
    return spark.table(f"{database}.{name}")


def register_partitioned(spark: SparkSession, name: str, path: str, columns_ddl: str, partition_col: str,
                         database: str = RAW_DATABASE) -> None:
    """Register a partitioned Parquet folder as ``database.name`` with a declared schema, then load its partitions.

    Declaring the schema lets a table be registered before any rows have landed in it.
    """
    ensure_database(spark, database)
    full = f"{database}.{name}"
    _drop_external(spark, full)
    spark.sql(f"CREATE TABLE {full} ({columns_ddl}) USING parquet PARTITIONED BY ({partition_col}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(full)
    spark.catalog.refreshTable(full)


def register_view(spark: SparkSession, name: str, query: str, database: str = RAW_DATABASE) -> None:
    """Name the result of ``query`` as ``database.name``, replacing only an earlier view."""
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
