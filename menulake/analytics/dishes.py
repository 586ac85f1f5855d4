"""Dish-level analyses: popularity, prices, vegetarian share and opening times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulake.functions.numbers import item_cost
from menulake.operators.topk import top_k_per_group
from menulake.plans.menus import MENU_CTES


def _bridge(categories: DataFrame) -> DataFrame:
    return categories.select("restaurant_id", F.col("categories").alias("category")).distinct()


def popular_dishes(items: DataFrame, categories: DataFrame, base: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` dishes per cuisine by the orders placed at the restaurants serving them.

    A dish's score is the sum of ``orders_placed`` over the distinct (restaurant id,
    orders) pairs serving it; dishes whose restaurants report no orders are left out.
    """
    served = items.where(F.col("item_name").isNotNull()).select("restaurant_id", "item_name").distinct()
    triples = served.join(_bridge(categories), "restaurant_id", "inner")
    orders = base.select(F.col("id").alias("restaurant_id"), "orders_placed").distinct()
    per_restaurant = (
        triples.join(orders, "restaurant_id", "left")
        .groupBy("category", "item_name", "restaurant_id")
        .agg(F.sum("orders_placed").alias("_s"), F.count("orders_placed").alias("_c"))
    )
    scored = (
        per_restaurant.groupBy("category", "item_name")
        .agg(F.sum("_s").alias("score"), F.count(F.lit(1)).alias("n_restaurants"), F.sum("_c").alias("_c"))
        .where(F.col("_c") > 0)
        .select("category", "item_name", F.col("score").cast("bigint").alias("score"), "n_restaurants")
    )
    ranked = top_k_per_group(scored, ["category"], [F.col("score").desc(), F.col("item_name").asc()], k)
    return ranked.select("category", "rank", "item_name", "score", "n_restaurants")


def priced_dishes(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (category, item id, restaurant id, cost) of items with a price."""
    priced = items.where(F.col("item_cost").isNotNull()).select(
        F.col("id").alias("item_id"), "restaurant_id", "item_cost", "item_name")
    return priced.join(_bridge(categories), "restaurant_id", "inner")


def dish_price_stats(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Exact count, minimum, median, mean and maximum dish price per cuisine."""
    pairs = priced_dishes(items, categories).select("category", "item_id", "restaurant_id", "item_cost").distinct()
    cost = F.col("item_cost").cast("double")
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_dishes"),
        F.min(cost).alias("min_cost"),
        F.percentile(cost, 0.5).alias("median_cost"),
        F.avg(cost).alias("mean_cost"),
        F.max(cost).alias("max_cost"),
    )


def approx_dish_price_quantiles(items: DataFrame, categories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile dish price per cuisine (mergeable sketches)."""
    pairs = priced_dishes(items, categories).select("category", "item_id", "restaurant_id", "item_cost").distinct()
    q = F.percentile_approx(F.col("item_cost").cast("double"), [0.1, 0.5, 0.9], accuracy)
    agg = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n_dishes"), q.alias("_q"))
    return agg.select("category", "n_dishes", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def cheapest_dishes(items: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest dishes of each cuisine, ties broken by item id and restaurant id."""
    pairs = priced_dishes(items, categories).select(
        "category", "item_id", "restaurant_id", "item_cost", "item_name").distinct()
    order = [F.col("item_cost").asc(), F.col("item_id").asc(), F.col("restaurant_id").asc(),
             F.col("item_name").asc()]
    ranked = top_k_per_group(pairs, ["category"], order, k)
    return ranked.select("category", "rank", "item_id", "restaurant_id", "item_name", "item_cost")


def veg_share(items: DataFrame) -> DataFrame:
    """Vegetarian and non-vegetarian dish counts and the vegetarian share per restaurant."""
    agg = items.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("veg_non_veg") == "veg").alias("veg_items"),
        F.count_if(F.col("veg_non_veg") == "non-veg").alias("non_veg_items"),
    )
    return agg.withColumn("veg_share", F.col("veg_items") / F.col("n_items"))


def menu_price_changes(food_items: DataFrame, menu_scrapes: DataFrame) -> DataFrame:
    """Each change of a dish's lowest price from one scrape of a restaurant's menu to the next that prices it."""
    priced = food_items.select("id", "name", "item_name", item_cost("item_cost").alias("_cost")).dropna().join(
        menu_scrapes.select(F.col("item_id").alias("id"), F.col("scraped_at").alias("changed_at")), "id")
    lowest = priced.groupBy("name", "item_name", "changed_at").agg(F.min("_cost").alias("new_cost"))
    w = Window.partitionBy("name", "item_name").orderBy("changed_at")
    compared = lowest.withColumns({"previous_at": F.lag("changed_at").over(w), "old_cost": F.lag("new_cost").over(w)})
    return compared.where(F.col("old_cost") != F.col("new_cost")).select(
        "name", "item_name", "previous_at", "changed_at", "old_cost", "new_cost")


def dish_price_variants(food_items: DataFrame) -> DataFrame:
    """Dishes of one restaurant name carrying more than one parsed price in the raw menu rows."""
    rows = food_items.select("name", "item_name", item_cost("item_cost").alias("cost")).where(
        F.col("name").isNotNull() & F.col("item_name").isNotNull() & F.col("cost").isNotNull())
    per_price = rows.groupBy("name", "item_name", "cost").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_price.groupBy("name", "item_name").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_prices"),
        F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"))
    return agg.where(F.col("n_prices") >= 2).select(
        "name", "item_name", F.col("n_rows").cast("bigint"), "n_prices", "min_cost", "max_cost")


def open_at_time(restaurants: DataFrame, at: dt.time = dt.time(21, 30)) -> DataFrame:
    """Restaurants open at time of day ``at``, counting hours that run past midnight."""
    t = at.hour * 3600 + at.minute * 60 + at.second
    o = F.pmod(F.unix_seconds("opening_time"), F.lit(86400))
    c = F.pmod(F.unix_seconds("closing_time"), F.lit(86400))
    is_open = (
        ((o < c) & (o <= t) & (F.lit(t) < c))
        | ((c < o) & ((F.lit(t) >= o) | (F.lit(t) < c)))
        | (o == c)
    )
    rows = restaurants.where(F.col("opening_time").isNotNull() & F.col("closing_time").isNotNull())
    return rows.where(is_open).select("id", "name", "opening_time", "closing_time").distinct()


# Reference SQL (DuckDB) over the raw views.
PRICED_SQL = f"""WITH {MENU_CTES},
priced AS (SELECT DISTINCT c.categories AS category, i.id AS item_id, i.restaurant_id, i.item_cost
           FROM items i JOIN categories c ON c.restaurant_id = i.restaurant_id WHERE i.item_cost IS NOT NULL)"""

DISH_PRICE_STATS_SQL = f"""{PRICED_SQL}
SELECT category, CAST(count(*) AS BIGINT) AS n_dishes, min(CAST(item_cost AS DOUBLE)) AS min_cost,
  quantile_cont(CAST(item_cost AS DOUBLE), 0.5) AS median_cost, avg(CAST(item_cost AS DOUBLE)) AS mean_cost,
  max(CAST(item_cost AS DOUBLE)) AS max_cost
FROM priced GROUP BY category"""

CHEAPEST_DISHES_SQL = f"""WITH {MENU_CTES},
priced AS (SELECT DISTINCT c.categories AS category, i.id AS item_id, i.restaurant_id, i.item_cost, i.item_name
           FROM items i JOIN categories c ON c.restaurant_id = i.restaurant_id WHERE i.item_cost IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category
             ORDER BY item_cost, item_id, restaurant_id, item_name NULLS FIRST) AS rk FROM priced)
SELECT category, CAST(rk AS INTEGER) AS rank, item_id, restaurant_id, item_name, item_cost FROM ranked WHERE rk <= 5"""

POPULAR_DISHES_SQL = f"""WITH {MENU_CTES},
served AS (SELECT DISTINCT c.categories AS category, i.item_name, i.restaurant_id
           FROM items i JOIN categories c ON c.restaurant_id = i.restaurant_id WHERE i.item_name IS NOT NULL),
orders AS (SELECT DISTINCT id, orders_placed FROM restaurant_base),
pairs AS (SELECT s.category, s.item_name, s.restaurant_id, o.orders_placed
          FROM served s LEFT JOIN orders o ON o.id = s.restaurant_id),
scored AS (SELECT category, item_name, CAST(sum(orders_placed) AS BIGINT) AS score,
             CAST(count(DISTINCT restaurant_id) AS BIGINT) AS n_restaurants
           FROM pairs GROUP BY category, item_name HAVING count(orders_placed) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, item_name) AS rk FROM scored)
SELECT category, CAST(rk AS INTEGER) AS rank, item_name, score, n_restaurants FROM ranked WHERE rk <= 10"""

VEG_SHARE_SQL = f"""WITH {MENU_CTES}
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS n_items,
  CAST(count(*) FILTER (WHERE veg_non_veg = 'veg') AS BIGINT) AS veg_items,
  CAST(count(*) FILTER (WHERE veg_non_veg = 'non-veg') AS BIGINT) AS non_veg_items,
  count(*) FILTER (WHERE veg_non_veg = 'veg') / count(*) AS veg_share
FROM items GROUP BY restaurant_id"""

DISH_PRICE_VARIANTS_SQL = r"""
WITH p AS (
  SELECT name, item_name,
    CASE WHEN regexp_full_match(trim(replace(item_cost, '₹', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN try_cast(trim(replace(item_cost, '₹', '')) AS FLOAT) END AS cost
  FROM food_items)
SELECT name, item_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT cost) AS BIGINT) AS n_prices,
  min(cost) AS min_cost, max(cost) AS max_cost
FROM p WHERE name IS NOT NULL AND item_name IS NOT NULL AND cost IS NOT NULL
GROUP BY name, item_name HAVING count(DISTINCT cost) >= 2"""

OPEN_AT_TIME_SQL = f"""WITH {MENU_CTES},
r AS (SELECT DISTINCT id, name, opening_time, closing_time,
        epoch(opening_time) AS o, epoch(closing_time) AS c FROM restaurants
      WHERE opening_time IS NOT NULL AND closing_time IS NOT NULL)
SELECT id, name, opening_time, closing_time FROM r
WHERE (o < c AND o <= 77400 AND 77400 < c) OR (c < o AND (77400 >= o OR 77400 < c)) OR o = c"""
