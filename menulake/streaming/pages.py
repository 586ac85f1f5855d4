"""The current page store maintained from a stream of fetches.

Every micro-batch merges its newest fetch of each url into the current table and publishes
the result as a new version, so readers always find one whole table.  The stream keeps no
state of its own: the table itself says which fetch is newest, an older fetch that arrives
late changes nothing, and a batch that runs again after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.sources.publish import current_version, publish_tables, read_published
from menulake.streaming.source import parquet_stream


def _newest(fetches: DataFrame) -> DataFrame:
    newest = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("_p"))
    return newest.select("url", F.col("_p.html").alias("html"), F.col("_p.fetched_at").alias("fetched_at"))


def start_latest_pages(spark: SparkSession, path: str, store: str, checkpoint: str, files_per_trigger: int = 100):
    """Keep the newest fetch of each url in the table published under ``store``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.select("url", "html", "fetched_at")
        if current_version(batch.sparkSession, store):
            fetches = fetches.unionByName(current_pages(batch.sparkSession, store))
        publish_tables(batch.sparkSession, store, {"pages": _newest(fetches)})

    return (parquet_stream(spark, path, files_per_trigger).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_pages(spark: SparkSession, store: str) -> DataFrame:
    """The current page store: the newest fetch of each url."""
    return read_published(spark, store, ["pages"])["pages"]


# Reference SQL (DuckDB): the stream's final table over the whole view ``web_pages``.
LATEST_PAGES_SQL = """SELECT url, arg_max(html, fetched_at) AS html, max(fetched_at) AS fetched_at
FROM web_pages GROUP BY url"""
