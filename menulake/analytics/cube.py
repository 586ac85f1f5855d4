"""Review volume and rating by city, cuisine and month, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.functions.dates import review_date, review_date_sql
from menulake.functions.numbers import lenient_float

COLUMNS = ["city", "cuisine", "month", "all_cities", "all_cuisines", "all_months", "n_reviews", "n_restaurants", "avg_rating"]


def monthly_ratings(reviews: DataFrame) -> DataFrame:
    """(name, month, _n, _rated, _stars): reviews of each restaurant name and month, with the sum of their ratings."""
    phrases = reviews.where(F.col("restaurant_name").isNotNull()).groupBy(
        F.col("restaurant_name").alias("name"), "timestamp", lenient_float("ratings").cast("double").alias("_rating")).agg(
        F.count(F.lit(1)).alias("_n"))
    return phrases.groupBy("name", F.trunc(review_date("timestamp"), "month").alias("month")).agg(
        F.sum("_n").alias("_n"), F.sum(F.when(F.col("_rating").isNotNull(), F.col("_n")).otherwise(0)).alias("_rated"),
        F.sum(F.col("_rating") * F.col("_n")).alias("_stars"))


def review_cube(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """One row for every combination of city, cuisine and month that occurs, for each choice of these dimensions.

    A dimension that is summed up is NULL and its ``all_`` flag true.  A review counts once under each
    cuisine of its restaurant, and once where cuisines are summed up.  Reviews are counted by name and
    month before they meet the listings, so a restaurant with a large share of them joins as a few rows.
    """
    city = F.when(F.startswith(F.col("url"), F.lit("/")), F.split_part("url", F.lit("/"), F.lit(2)))
    listed = listings.where(F.col("name").isNotNull()).groupBy(
        "name", "id", city.alias("city"), F.array_distinct(F.split("categories", ", ")).alias("_cuisines")).agg(
        F.count(F.lit(1)).alias("_listings"))
    facts = monthly_ratings(reviews).join(listed, "name")
    facts = facts.withColumns({c: F.col(c) * F.col("_listings") for c in ("_n", "_rated", "_stars")})
    totals = [F.sum("_n").alias("n_reviews"), F.count_distinct("id").alias("n_restaurants"),
              (F.sum("_stars") / F.nullif(F.sum("_rated"), F.lit(0))).alias("avg_rating")]
    flags = [F.grouping("city").cast("boolean").alias("all_cities"), F.grouping("month").cast("boolean").alias("all_months")]

    summed = facts.cube("city", "month").agg(*flags, *totals).withColumns(
        {"cuisine": F.lit(None).cast("string"), "all_cuisines": F.lit(True)})
    by_cuisine = facts.withColumn("cuisine", F.explode_outer("_cuisines")).groupingSets(
        [["cuisine", "city", "month"], ["cuisine", "city"], ["cuisine", "month"], ["cuisine"]], "cuisine", "city", "month").agg(
        *flags, *totals).withColumn("all_cuisines", F.lit(False))
    return summed.select(*COLUMNS).unionByName(by_cuisine.select(*COLUMNS))


# Reference SQL (DuckDB) over the raw views.
REVIEW_CUBE_SQL = f"""WITH facts AS (
  SELECT row_number() OVER () AS fact, i.id,
    CASE WHEN starts_with(i.url, '/') THEN split_part(i.url, '/', 2) END AS city,
    CASE WHEN i.categories IS NULL THEN [NULL] ELSE list_distinct(string_split(i.categories, ', ')) END AS cuisines,
    CAST(date_trunc('month', {review_date_sql('r.timestamp')}) AS DATE) AS month,
    CASE WHEN regexp_full_match(trim(r.ratings), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
         THEN CAST(try_cast(trim(r.ratings) AS FLOAT) AS DOUBLE) END AS rating
  FROM reviews r JOIN restaurant_info i ON r.restaurant_name = i.name),
by_cuisine AS (SELECT * EXCLUDE cuisines, unnest(cuisines) AS cuisine FROM facts)
SELECT city, NULL AS cuisine, month, grouping(city) = 1 AS all_cities, true AS all_cuisines, grouping(month) = 1 AS all_months,
  count(*) AS n_reviews, count(DISTINCT id) AS n_restaurants, avg(rating) AS avg_rating
FROM facts GROUP BY CUBE (city, month)
UNION ALL
SELECT city, cuisine, month, grouping(city) = 1, false, grouping(month) = 1, count(*), count(DISTINCT id), avg(rating)
FROM by_cuisine GROUP BY GROUPING SETS ((cuisine, city, month), (cuisine, city), (cuisine, month), (cuisine))"""
