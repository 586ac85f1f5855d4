"""Streaming jobs run to completion over the lake's tables (trigger: available now).

Each job keeps its checkpoint and outputs under the shared checkpoint folder; running
it again with the same folder processes only data that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menulake.sources.tables import read_table, table_path
from menulake.streaming import curated, ingest, pages, reviews
from menulake.workspace import run_folder


def _run(query) -> None:
    query.awaitTermination()


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new landed CSV object's rows once to the raw lake tables."""
    folder = run_folder(spark, "ingest_on_arrival")
    _run(ingest.start_ingest(spark, table_path(data_dir, "landed_objects"), f"{folder}/lake", f"{folder}/checkpoint",
                             database="menulake_ingested"))
    return ingest.ingested_rows(spark, f"{folder}/lake")


def stream_curated_reviews(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Curated reviews of all exports landed so far; scheduled runs name a ``target`` folder and go on where the last one stopped."""
    folder = target or run_folder(spark, "stream_curated_reviews")
    _run(curated.start_curated_reviews(spark, table_path(data_dir, "landed_objects"), read_table(spark, data_dir, "restaurant_info"),
                                       f"{folder}/lake", f"{folder}/checkpoint"))
    return curated.curated_reviews(spark, f"{folder}/lake")


def stream_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running review counts and mean rating per restaurant name."""
    folder = run_folder(spark, "stream_review_counts")
    _run(reviews.start_review_counts(spark, table_path(data_dir, "reviews"), f"{folder}/counts",
                                     f"{folder}/checkpoint"))
    return reviews.review_counts_table(spark, f"{folder}/counts")


def stream_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review content emitted once as review rows stream in."""
    folder = run_folder(spark, "stream_dedup_reviews")
    _run(reviews.start_dedup(spark, table_path(data_dir, "reviews"), f"{folder}/reviews", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/reviews")


def stream_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current page store maintained from the stream of fetches."""
    folder = run_folder(spark, "stream_latest_pages")
    _run(pages.start_latest_pages(spark, table_path(data_dir, "web_pages"), f"{folder}/store",
                                  f"{folder}/checkpoint"))
    return pages.current_pages(spark, f"{folder}/store")
