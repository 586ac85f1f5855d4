"""Listings that menus and reviews with a mistyped restaurant name probably belong to.

Two names at most two edits apart become equal when at most two letters are left out of
each, so names are joined on digests of what remains.  A name of n letters has about n²/2
such remainders; long names are therefore joined on thirds instead: two edits leave one of
the three thirds of a name as it is, moved by at most two places.  Either way only names
that are close to each other meet, and their exact distance decides.

A name's remainders take hundreds of times its own space, which Spark's estimates don't see.
The joins are therefore merge joins by hint: no side is ever gathered for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.analytics.quality import normal_name

EDITS = 2
LONG = 36  # letters from which a listing name is found by its thirds


def _one_left_out(name: Column) -> Column:
    """``name`` and every text that it gives with one letter left out."""
    n = F.length(name)
    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n)))
    return F.array_distinct(F.concat(F.array(name), shorter))


def _remainders(norm: str) -> Column:
    """Digests of a name with up to two letters left out."""
    texts = F.flatten(F.transform(_one_left_out(F.col(norm)), _one_left_out))
    return F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t)))


def _third(name: Column, length: Column, k: int, moved: Column) -> Column:
    """Digest of the ``k``-th third of a name of ``length`` letters, taken ``moved`` places further on in ``name``."""
    start = F.floor(length * k / 3).cast("int")
    size = F.floor(length * (k + 1) / 3).cast("int") - start
    return F.xxhash64(F.lit(k), length, F.substring(name, start + 1 + moved, size))


def _own_thirds(norm: str) -> Column:
    return F.array(*[_third(F.col(norm), F.length(norm), k, F.lit(0)) for k in range(3)])


def _possible_thirds(norm: str) -> Column:
    """Digests of the thirds that listing names close to this name can have: of any near length, moved by up to two places."""
    shifts = [F.lit(s) for s in range(-EDITS, EDITS + 1)]
    return F.array_distinct(F.array(*[_third(F.col(norm), F.length(norm) + longer, k, moved)
                                      for longer in shifts for k in range(3) for moved in shifts]))


def close_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(_left, _right, distance): all pairs of the distinct names ``_left`` and ``_right`` at distance 1 or 2."""
    def met(a: DataFrame, b: DataFrame, a_keys: Column, b_keys: Column) -> DataFrame:
        keyed = b.select("_right", F.explode(b_keys).alias("_key")).hint("merge")
        return a.select("_left", F.explode(a_keys).alias("_key")).join(keyed, "_key").drop("_key")

    short = met(left.where(F.length("_left") < LONG + EDITS), right.where(F.length("_right") < LONG), _remainders("_left"), _remainders("_right"))
    long = met(left.where(F.length("_left") >= LONG - EDITS), right.where(F.length("_right") >= LONG), _possible_thirds("_left"), _own_thirds("_right"))
    pairs = short.unionByName(long).distinct().withColumn("distance", F.levenshtein("_left", "_right", EDITS))
    return pairs.where(F.col("distance") > 0)


def misspelled_names(listings: DataFrame, food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each menu or review name that no listing has, with every listing name one or two letters away.

    Case, white space and percent signs don't count.  ``n_rows`` are the rows of the source with that name.
    """
    listed = listings.where(F.col("name").isNotNull()).select(F.col("name").alias("listing_name")).distinct().withColumn(
        "_right", normal_name(F.col("listing_name")))
    named = lambda df, source, name: df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("source_name")).agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(source))
    sources = named(food_items, "menu", "name").unionByName(named(reviews, "review", "restaurant_name")).withColumn(
        "_left", normal_name(F.col("source_name")))
    unknown = sources.join(listed.hint("merge"), F.col("_left") == F.col("_right"), "left_anti")
    pairs = close_names(unknown.select("_left").distinct(), listed.select("_right").distinct())
    return unknown.join(pairs.hint("merge"), "_left").join(listed.hint("merge"), "_right").select("source", "source_name", "listing_name", "distance", "n_rows")

