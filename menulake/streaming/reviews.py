"""Streams over raw review rows: running per-restaurant counts and content deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.analytics.quality import REVIEW_CONTENT
from menulake.functions.numbers import lenient_float
from menulake.sources.publish import publish_tables, read_published
from menulake.streaming.source import parquet_stream


def review_stream(spark: SparkSession, path: str, files_per_trigger: int = 100) -> DataFrame:
    """Raw reviews at ``path`` read as a file stream."""
    return parquet_stream(spark, path, files_per_trigger)


def running_counts(reviews: DataFrame) -> DataFrame:
    """Per restaurant name: rows, rows with a decimal rating and the sum of those ratings."""
    rating = lenient_float("ratings").cast("double")
    return reviews.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(rating).alias("n_rated"), F.sum(rating).alias("rating_sum"))


def start_review_counts(spark: SparkSession, path: str, output: str, checkpoint: str):
    """Keep the running counts table under ``output``; each trigger publishes a whole new version."""
    agg = running_counts(review_stream(spark, path))

    def publish(df: DataFrame, batch_id: int) -> None:
        publish_tables(df.sparkSession, output, {"review_counts": df})

    return (agg.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def review_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """The running counts table with the mean rating."""
    t = read_published(spark, output, ["review_counts"])["review_counts"]
    return t.select("restaurant_name", "n_reviews", "n_rated",
                    F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated")).alias("avg_rating"))


def content_digest(columns: list[str]) -> F.Column:
    """SHA-256 of an unambiguous encoding of ``columns``: each value length-prefixed, NULL marked."""
    parts = [F.when(F.col(c).isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), F.col(c))) for c in columns]
    return F.sha2(F.concat_ws("", *parts), 256)


def start_dedup(spark: SparkSession, path: str, output: str, checkpoint: str):
    """Emit each distinct review content once to the Parquet table at ``output`` (exactly once).

    The deduplication state is keyed by a 32-byte digest of the content rather than the
    content itself, so state grows by a fixed size per distinct review however long its text.
    """
    keyed = review_stream(spark, path).withColumn("_content", content_digest(REVIEW_CONTENT))
    distinct = keyed.dropDuplicates(["_content"])
    return (distinct.select("id", *REVIEW_CONTENT).writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Reference SQL (DuckDB): the stream's final table equals this aggregate over the whole view ``reviews``.
REVIEW_COUNTS_SQL = r"""
WITH r AS (SELECT restaurant_name,
  CASE WHEN regexp_full_match(trim(ratings), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN CAST(try_cast(trim(ratings) AS FLOAT) AS DOUBLE) END AS rating FROM reviews)
SELECT restaurant_name, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(rating) AS BIGINT) AS n_rated,
  avg(rating) AS avg_rating
FROM r GROUP BY restaurant_name"""
