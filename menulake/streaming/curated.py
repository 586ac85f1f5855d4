"""Curated reviews kept current while exports of reviews and listings land in any order.

A review belongs to every listing of its name, whichever of the two arrives first.  Each micro-batch
therefore adds its own reviews linked to all listings so far, and the earlier reviews linked to its own
listings; nothing else is computed again.

An earlier upload of an export may arrive late and take the place of the one ingested before.  Linked rows
name the export versions they come from, and readers keep those rows whose versions count, so the table
always follows from the ingested rows alone, whatever the order of arrival, the number of runs and restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.joins import skew_safe_join
from menulake.plans.reviews import REVIEW_COLUMNS, clean_reviews
from menulake.streaming.ingest import CURRENT, start_ingest, table_schema, write_batch

VERSION = ["object_key", "event_time"]
LINKED = ("id bigint, hashed_user_name int, reviews string, ratings float, type string, date date, "
          "object_key string, event_time timestamp, listing_key string, listing_time timestamp")


def _link(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Every review with every listing of its name, and the export versions of both."""
    cleaned = clean_reviews(reviews, keep=tuple(VERSION)).where(F.col("restaurant_name").isNotNull())
    named = listings.where(F.col("name").isNotNull()).select(
        F.col("id").alias("_listing_id"), "name", F.col("object_key").alias("listing_key"), F.col("event_time").alias("listing_time"))
    linked = skew_safe_join(cleaned, named, "restaurant_name", "name")
    return linked.select(F.col("_listing_id").alias("id"), *REVIEW_COLUMNS[1:], *VERSION, "listing_key", "listing_time")


def link_batch(spark: SparkSession, batch_id: int, lake: str, known: DataFrame) -> None:
    """Write the links that the rows of micro-batch ``batch_id`` add; ``known`` are listings that did not land."""
    landed = {t: spark.read.schema(f"{table_schema(t)}, batch_id bigint").parquet(f"{lake}/{t}") for t in ("reviews", "restaurant_info")}
    new, before = ({t: df.where(when) for t, df in landed.items()} for when in (F.col("batch_id") == batch_id, F.col("batch_id") < batch_id))
    listings = landed["restaurant_info"].where(F.col("batch_id") <= batch_id).select("id", "name", *VERSION)
    known = known.select("id", "name", F.lit(None).cast("string").alias("object_key"), F.lit(None).cast("timestamp").alias("event_time"))
    links = _link(new["reviews"], known.unionByName(listings))
    if not new["restaurant_info"].isEmpty():
        links = links.unionByName(_link(before["reviews"], new["restaurant_info"]))
    write_batch(links, f"{lake}/_curated_reviews", batch_id)


def start_curated_reviews(spark: SparkSession, landed_path: str, known_listings: DataFrame, lake: str, checkpoint: str,
                          files_per_trigger: int = 100):
    """Ingest the exports at ``landed_path`` that are new and link their reviews; returns the streaming query."""
    write_batch(spark.createDataFrame([], LINKED), f"{lake}/_curated_reviews", -1)
    return start_ingest(spark, landed_path, lake, checkpoint, files_per_trigger, derive=partial(link_batch, lake=lake, known=known_listings))


def curated_reviews(spark: SparkSession, lake: str) -> DataFrame:
    """The curated reviews of everything ingested so far."""
    rows = spark.read.schema(LINKED).parquet(f"{lake}/_curated_reviews")
    current = spark.sql(CURRENT.format(lake=lake))
    rows = rows.join(current, VERSION, "left_semi")
    landed = rows.join(current.toDF("listing_key", "listing_time"), ["listing_key", "listing_time"], "left_semi")
    return rows.where(F.col("listing_key").isNull()).select(*REVIEW_COLUMNS).unionByName(landed.select(*REVIEW_COLUMNS))
