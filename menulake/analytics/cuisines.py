"""Cuisine-level analyses over the category bridge and the restaurant base table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.operators.topk import top_k_per_group
from menulake.plans.listings import LISTING_CTES

# Price bands of cost for one, as (label, lower bound inclusive, upper bound exclusive).
PRICE_BANDS = [("under 250", None, 250), ("250-499", 250, 500), ("500-999", 500, 1000), ("1000+", 1000, None)]


def price_band(cost) -> F.Column:
    """Band label of a cost for one; NULL cost gives NULL."""
    c = F.col(cost) if isinstance(cost, str) else cost
    expr = None
    for label, lo, hi in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cuisine_summary(categories: DataFrame, base: DataFrame) -> DataFrame:
    """Per category: distinct restaurants, mean cost over distinct (id, cost), ids with a discount.

    Both sides are reduced to one row per (id, category) and one row per id before the
    join, so repeated listing rows never multiply.
    """
    per_id = base.groupBy("id").agg(
        F.collect_set("cost_for_one").alias("_costs"),
        F.max(F.col("discount_id").isNotNull().cast("int")).alias("_disc"),
    )
    bridge = categories.select(F.col("restaurant_id").alias("id"), F.col("categories").alias("category")).distinct()
    joined = bridge.join(per_id, "id", "inner")
    cost_sum = F.aggregate("_costs", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.sum(cost_sum).alias("_cost_sum"),
        F.sum(F.size("_costs")).alias("_cost_n"),
        F.sum("_disc").cast("bigint").alias("with_discount"),
    )
    return agg.select(
        "category", "n_restaurants",
        F.when(F.col("_cost_n") > 0, F.col("_cost_sum") / F.col("_cost_n")).cast("double").alias("avg_cost"),
        "with_discount",
    )


def market_gaps(categories: DataFrame, base: DataFrame) -> DataFrame:
    """Restaurants and orders per (category, price band), every band of every category included."""
    bridge = categories.select(F.col("restaurant_id").alias("id"), F.col("categories").alias("category")).distinct()
    facts = base.select("id", "cost_for_one", "orders_placed").distinct()
    tuples = bridge.join(facts, "id", "inner").distinct()
    banded = (
        tuples.withColumn("price_band", price_band("cost_for_one")).where(F.col("price_band").isNotNull())
        .groupBy("category", "price_band", "id")
        .agg(F.sum(F.coalesce("orders_placed", F.lit(0))).alias("_orders"))
        .groupBy("category", "price_band")
        .agg(F.count(F.lit(1)).alias("n_restaurants"), F.sum("_orders").cast("bigint").alias("total_orders"))
    )
    grid = tuples.select("category").distinct().withColumn(
        "price_band", F.explode(F.array(*[F.lit(b[0]) for b in PRICE_BANDS])))
    out = grid.join(banded, ["category", "price_band"], "left")
    return out.select(
        "category", "price_band",
        F.coalesce("n_restaurants", F.lit(0)).cast("bigint").alias("n_restaurants"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
    )


def top_rated_per_city(base: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated restaurants per city (first path segment of the listing url)."""
    rows = base.select("id", "name", "url", "stars", "orders_placed").distinct().where(
        F.col("stars").isNotNull() & F.col("url").startswith("/"))
    rows = rows.withColumn("city", F.substring_index(F.expr("substring(url, 2)"), "/", 1))
    order = [F.col("stars").desc(), F.col("orders_placed").desc_nulls_last(),
             F.col("id").asc(), F.col("name").asc(), F.col("url").asc()]
    ranked = top_k_per_group(rows, ["city"], order, k)
    return ranked.select("city", "rank", "id", "name", "stars", "orders_placed")


# Reference SQL (DuckDB) over the raw view ``restaurant_info``.

CUISINE_SUMMARY_SQL = f"""
WITH {LISTING_CTES},
joined AS (SELECT c.categories AS category, b.* FROM categories c JOIN restaurant_base b ON c.restaurant_id = b.id),
costs AS (SELECT DISTINCT category, id, cost_for_one FROM joined WHERE cost_for_one IS NOT NULL)
SELECT j.category,
  CAST(count(DISTINCT j.id) AS BIGINT) AS n_restaurants,
  CAST((SELECT avg(cost_for_one) FROM costs c WHERE c.category = j.category) AS DOUBLE) AS avg_cost,
  CAST(count(DISTINCT CASE WHEN j.discount_id IS NOT NULL THEN j.id END) AS BIGINT) AS with_discount
FROM joined j GROUP BY j.category
"""

MARKET_GAPS_SQL = f"""
WITH {LISTING_CTES},
tuples AS (SELECT DISTINCT c.categories AS category, b.id, b.cost_for_one, b.orders_placed
           FROM categories c JOIN restaurant_base b ON c.restaurant_id = b.id),
banded AS (SELECT *, CASE WHEN cost_for_one < 250 THEN 'under 250' WHEN cost_for_one < 500 THEN '250-499'
                          WHEN cost_for_one < 1000 THEN '500-999' WHEN cost_for_one >= 1000 THEN '1000+' END AS price_band
           FROM tuples),
bands AS (SELECT unnest(['under 250', '250-499', '500-999', '1000+']) AS price_band),
grid AS (SELECT DISTINCT t.category, b.price_band FROM tuples t, bands b)
SELECT g.category, g.price_band,
  CAST(count(DISTINCT x.id) AS BIGINT) AS n_restaurants,
  CAST(coalesce(sum(coalesce(x.orders_placed, 0)), 0) AS BIGINT) AS total_orders
FROM grid g LEFT JOIN banded x ON x.category = g.category AND x.price_band = g.price_band
GROUP BY g.category, g.price_band
"""

TOP_RATED_PER_CITY_SQL = f"""
WITH {LISTING_CTES},
rows AS (SELECT DISTINCT id, name, url, stars, orders_placed FROM restaurant_base
         WHERE stars IS NOT NULL AND starts_with(url, '/')),
ranked AS (SELECT split_part(substr(url, 2), '/', 1) AS city, *,
  row_number() OVER (PARTITION BY split_part(substr(url, 2), '/', 1)
                     ORDER BY stars DESC, orders_placed DESC NULLS LAST, id, name NULLS FIRST, url) AS rk FROM rows)
SELECT city, CAST(rk AS INTEGER) AS rank, id, name, stars, orders_placed FROM ranked WHERE rk <= 10
"""
