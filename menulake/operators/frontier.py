"""The scrapers' work lists: listings whose restaurant name has no loaded rows yet.

``NOT IN`` over a fact table is planned by Spark as a null-aware anti join that
broadcasts the whole right side.  Here the right side is reduced to its distinct
names and joined with ``left_anti``; SQL's three-valued result is kept by a one-row
guard computed first: any NULL among the loaded names empties the result, and an
empty loaded set keeps every listing row, NULL names included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.operators.sequence import with_sequence


def not_in_names(listings: DataFrame, loaded: DataFrame, loaded_col: str) -> DataFrame:
    """Rows of ``listings`` whose ``name`` is NOT IN ``loaded[loaded_col]`` (SQL semantics)."""
    guard = loaded.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(loaded_col).isNull()).alias("nulls")).first()
    if guard["nulls"] > 0:
        return listings.limit(0)
    if guard["n"] == 0:
        return listings
    names = loaded.select(F.col(loaded_col).alias("_loaded")).distinct()
    return listings.where(F.col("name").isNotNull()).join(
        names, F.col("name") == F.col("_loaded"), "left_anti")


def pending_menu_urls(listings: DataFrame, food_items: DataFrame) -> DataFrame:
    """Listing urls of restaurants with no menu row under their name; repeats kept."""
    return not_in_names(listings, food_items, "name").select("url")


def pending_review_urls(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listing urls of restaurants with no review row, numbered by url descending, NULL last."""
    pending = not_in_names(listings, reviews, "restaurant_name").select("url", "id")
    # The id spreads equal and missing urls over range partitions.
    return with_sequence(pending, [F.col("url").desc_nulls_last(), F.col("id")], name="pos").select("url", "pos")


# Reference SQL (DuckDB) with SQL's own NOT IN over the raw views.
PENDING_MENU_URLS_SQL = "SELECT url FROM restaurant_info WHERE name NOT IN (SELECT name FROM food_items)"
PENDING_REVIEW_URLS_SQL = """SELECT url, row_number() OVER (ORDER BY url DESC NULLS LAST) AS pos
FROM restaurant_info WHERE name NOT IN (SELECT restaurant_name FROM reviews)"""
