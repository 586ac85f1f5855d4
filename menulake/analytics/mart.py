"""The restaurant mart: one wide row per listed restaurant for people who explore the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.analytics.ratings import linked_ratings, restaurant_review_stats
from menulake.functions.numbers import item_cost
from menulake.plans.listings import CuratedListings


def _menus(food_items: DataFrame, base: DataFrame) -> DataFrame:
    """Per restaurant id: its dishes and price range.  Menus are reduced to dishes before they meet the listings."""
    dishes = food_items.where(F.col("name").isNotNull()).select("name", "item_name", item_cost("item_cost").alias("_cost"))
    dishes = dishes.groupBy("name", "item_name").agg(F.min("_cost").alias("_low"), F.max("_cost").alias("_high"))
    per_id = dishes.join(base.select("id", "name").distinct(), "name").groupBy("id", "item_name").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    return per_id.groupBy("id").agg(F.count("item_name").alias("n_dishes"), F.min("_low").alias("min_item_cost"),
                                    F.max("_high").alias("max_item_cost"))


def restaurant_mart(listings: CuratedListings, food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every distinct listing with its offer's label, cuisines, menu size and prices, and review figures."""
    base = listings.restaurant_base
    offers = listings.discounts.select(F.col("id").alias("discount_id"), "discount")
    cuisines = listings.categories.groupBy(F.col("restaurant_id").alias("id")).agg(
        F.array_sort(F.collect_set("categories")).alias("cuisines"))
    rated = restaurant_review_stats(linked_ratings(reviews, base, by_user=True))
    wide = (base.distinct().join(offers, "discount_id", "left").join(cuisines, "id", "left")
            .join(_menus(food_items, base), "id", "left").join(rated, "id", "left"))
    none = F.array().cast("array<string>")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return wide.select("id", "name", "url", "discount", F.coalesce("cuisines", none).alias("cuisines"), "cost_for_one",
                       "orders_placed", "stars", zero("n_dishes"), "min_item_cost", "max_item_cost", zero("n_reviews"),
                       zero("n_rated"), "avg_rating", "last_date")
