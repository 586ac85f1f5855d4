"""What reviews say about single dishes: mentions of a dish's whole name in reviews of its restaurant.

Names and texts are compared as sequences of lowercase words.  A review meets the menu of its restaurant
once.  It is cut into the word sequences that are as long as some dish name, and only those on the menu
leave its row, so the many sequences of a text are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.analytics.quality import dedup_reviews
from menulake.functions.numbers import DECIMAL
from menulake.operators.joins import join_checked_small

NOT_IN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"


def spoken_words(text: Column | str) -> Column:
    """Lowercase words of a text: runs of letters, combining marks and digits; an empty array without any."""
    spaced = F.trim(F.regexp_replace(F.lower(text), NOT_IN_WORDS, " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def dish_review_ratings(food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per dish on a menu, the distinct reviews of its restaurant that mention it, and their mean rating.

    Markup in review texts separates words.  Dishes that no review mentions are left out.
    """
    menu = food_items.select("name", "item_name").where("name IS NOT NULL AND item_name IS NOT NULL").distinct()
    words = spoken_words("item_name")
    menu = menu.select("name", "item_name", F.size(words).alias("n"), F.array_join(words, " ").alias("phrase")).where("n > 0")
    menus = menu.groupBy(F.col("name").alias("_name")).agg(F.collect_set("n").alias("lengths"), F.collect_set("phrase").alias("dishes"))
    rating = F.trim("ratings")
    said = dedup_reviews(reviews).where(F.col("reviews").isNotNull()).select(
        F.col("restaurant_name").alias("name"), F.when(rating.rlike(DECIMAL), rating.try_cast("double")).alias("rating"),
        spoken_words(F.regexp_replace("reviews", "<[^>]*>", " ")).alias("words"))
    said = join_checked_small(said, menus, F.col("name") == F.col("_name"), "inner")
    phrases = F.expr("""array_intersect(dishes, flatten(transform(filter(lengths, n -> n <= size(words)), n ->
        transform(sequence(0, size(words) - n), i -> array_join(slice(words, i + 1, n), ' ')))))""")
    mentioned = said.select("name", "rating", F.explode(phrases).alias("phrase"))
    rated = mentioned.groupBy("name", "phrase").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating"))
    return menu.join(rated, ["name", "phrase"]).select("name", "item_name", "n_mentions", "n_rated", "avg_rating")
