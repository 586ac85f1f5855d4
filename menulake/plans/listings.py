"""Listing curation: discount dimension, restaurant base table and category bridge.

Raw ``restaurant_info`` rows become

* ``discounts (id INT, discount STRING)``: distinct offer labels, delivery-time texts
  ending in ``min`` left out, numbered 1..n in code-point order with NULL first;
* ``restaurant_base``: one row per raw row with parsed cost, orders and stars and the
  label replaced by its discount id;
* ``categories (restaurant_id, categories)``: one row per ``, ``-separated category.

Discount ids are ranks, so a new label renumbers the later ones: always write the
dimension and the tables that refer to it in the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.functions.numbers import cost_for_one, orders_placed, stars
from menulake.operators.joins import join_checked_small
from menulake.operators.sequence import with_sequence

BASE_COLUMNS = ["id", "name", "url", "discount_id", "orders_placed", "stars", "cost_for_one"]


def is_offer(label: str) -> Column:
    """Whether a discount text is an offer label (or NULL) and not a delivery time ending in ``min``."""
    return ~F.coalesce(F.col(label).endswith("min"), F.lit(False))


def discount_labels(listings: DataFrame) -> DataFrame:
    """Distinct discount labels, NULL counted once, without those ending in ``min``."""
    return listings.select("discount").distinct().where(is_offer("discount"))


def discount_dimension(listings: DataFrame) -> DataFrame:
    """``discounts``: kept labels numbered 1..n ascending by code point, NULL first."""
    numbered = with_sequence(discount_labels(listings), [F.col("discount").asc_nulls_first()], name="id")
    return numbered.select(F.col("id").cast("int").alias("id"), "discount")


def parse_listings(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows with cost for one, orders placed and stars parsed; columns ``keep`` stay."""
    return listings.select(
        "id", "name", "url", "discount",
        orders_placed("orders_placed").alias("orders_placed"),
        stars("stars").alias("stars"),
        cost_for_one("cost").alias("cost_for_one"),
        *keep,
    )


def restaurant_base(listings: DataFrame, discounts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw listing row with the discount label replaced by its id; columns ``keep`` stay.

    The dimension is joined on equal labels, so NULL and dropped labels get no id.  It is
    broadcast only after its row count is checked.
    """
    dim = discounts.where(F.col("discount").isNotNull()).select(
        F.col("discount").alias("_label"), F.col("id").alias("discount_id"))
    parsed = parse_listings(listings, keep)
    joined = join_checked_small(parsed, dim, parsed["discount"] == dim["_label"], "left")
    return joined.select(*BASE_COLUMNS, *keep)


def category_bridge(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of ``categories`` split on ``, ``; untrimmed, repeats kept, NULL gives none; columns ``keep`` stay."""
    return listings.select(
        F.col("id").alias("restaurant_id"),
        F.explode(F.split(F.col("categories"), ", ")).alias("categories"),
        *keep,
    )


@dataclass
class CuratedListings:
    discounts: DataFrame
    restaurant_base: DataFrame
    categories: DataFrame


def curate_listings(listings: DataFrame) -> CuratedListings:
    """The three listing outputs from one snapshot of raw ``restaurant_info``."""
    discounts = discount_dimension(listings)
    return CuratedListings(discounts, restaurant_base(listings, discounts), category_bridge(listings))


# Reference SQL (DuckDB) for the listing outputs over a view ``restaurant_info``.
# LISTING_CTES defines ``discounts``, ``restaurant_base`` and ``categories`` as CTEs.
LISTING_CTES = r"""
discounts AS (
  SELECT CAST(row_number() OVER (ORDER BY discount ASC NULLS FIRST) AS INTEGER) AS id, discount
  FROM (SELECT DISTINCT discount FROM restaurant_info)
  WHERE discount IS NULL OR NOT suffix(discount, 'min')
),
parsed AS (
  SELECT id, name, url, discount,
    trim(regexp_replace(orders_placed, '[^0-9]+', ' ', 'g')) AS _orders,
    trim(regexp_replace(stars, '[^0-9.]', ' ', 'g')) AS _stars,
    trim(substr(split_part(cost, ' ', 1), 2)) AS _cost
  FROM restaurant_info
),
restaurant_base AS (
  SELECT p.id, p.name, p.url, d.id AS discount_id,
    CASE WHEN regexp_full_match(_orders, '[0-9]+') THEN try_cast(_orders AS INTEGER) END AS orders_placed,
    CASE WHEN regexp_full_match(_stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(_stars AS FLOAT) END AS stars,
    CASE WHEN regexp_full_match(_cost, '[+-]?[0-9]+(\.[0-9]+)?')
      THEN try_cast(regexp_extract(_cost, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS cost_for_one
  FROM parsed p LEFT JOIN discounts d ON p.discount = d.discount
),
categories AS (
  SELECT id AS restaurant_id, unnest(string_split(categories, ', ')) AS categories
  FROM restaurant_info WHERE categories IS NOT NULL
)
"""

DISCOUNT_DIMENSION_SQL = f"WITH {LISTING_CTES} SELECT id, discount FROM discounts"
RESTAURANT_BASE_SQL = f"WITH {LISTING_CTES} SELECT * FROM restaurant_base"
CATEGORY_BRIDGE_SQL = f"WITH {LISTING_CTES} SELECT restaurant_id, categories FROM categories"
