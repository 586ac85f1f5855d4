"""Rating and review-volume analyses over linked and raw reviews.

Reviews are counted by restaurant name, date and rating before they are linked to listings
(``linked_ratings``), so no analysis reads or moves a review's text, and a restaurant with a
large share of all reviews joins as a few rows per day.  ``n`` is the number of curated
reviews that a linked row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulake.functions.dates import review_date, review_date_sql
from menulake.functions.hours import opening_hours_ctes
from menulake.functions.numbers import lenient_float
from menulake.functions.text import pseudonymize_user
from menulake.plans.listings import LISTING_CTES


def linked_ratings(reviews: DataFrame, base: DataFrame, by_user: bool = False) -> DataFrame:
    """(id, date, ratings, n) of the curated reviews of each restaurant, in one or more rows; ``by_user`` adds hashed_user_name."""
    user = [pseudonymize_user("user_name").alias("hashed_user_name")] if by_user else []
    facts = reviews.where(F.col("restaurant_name").isNotNull()).groupBy(
        F.col("restaurant_name").alias("name"), "timestamp", lenient_float("ratings").alias("ratings"), *user).agg(
        F.count(F.lit(1)).alias("_reviews"))
    # Dates are resolved once for all reviews of a phrase; depending on the count, no filter on them moves below it.
    facts = facts.withColumn("date", F.when(F.col("_reviews") > 0, review_date("timestamp"))).drop("timestamp")
    listed = base.where(F.col("name").isNotNull()).groupBy("name", "id").agg(F.count(F.lit(1)).alias("_listings"))
    return facts.join(listed, "name").withColumn("n", F.col("_reviews") * F.col("_listings")).drop(
        "name", "_reviews", "_listings")


def _rated(linked: DataFrame) -> DataFrame:
    return linked.where(F.col("date").isNotNull() & F.col("ratings").isNotNull())


def _reviews_where(condition) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _rating_sum() -> Column:
    return F.sum(F.col("ratings").cast("double") * F.col("n"))


def sentiment_by_month(linked: DataFrame) -> DataFrame:
    """Shares of high (>= 4), middle and low (<= 2) ratings per restaurant and month."""
    r = F.col("ratings")
    agg = _rated(linked).groupBy("id", F.trunc("date", "month").alias("month")).agg(
        F.sum("n").alias("n_reviews"),
        _reviews_where(r >= 4).alias("_hi"),
        _reviews_where((r > 2) & (r < 4)).alias("_mid"),
        _reviews_where(r <= 2).alias("_lo"),
    )
    n = F.col("n_reviews")
    return agg.select(
        "id", "month", "n_reviews",
        (F.col("_hi") / n).alias("high_share"), (F.col("_mid") / n).alias("mid_share"),
        (F.col("_lo") / n).alias("low_share"),
    )


def restaurant_review_stats(linked: DataFrame) -> DataFrame:
    """Per restaurant id: volume, rated volume, mean rating, date span and distinct reviewers."""
    per_user = linked.groupBy("id", "hashed_user_name").agg(
        F.sum("n").alias("_n"), _reviews_where(F.col("ratings").isNotNull()).alias("_nr"),
        _rating_sum().alias("_s"),
        F.min("date").alias("_d0"), F.max("date").alias("_d1"))
    agg = per_user.groupBy("id").agg(
        F.sum("_n").alias("n_reviews"), F.sum("_nr").alias("n_rated"), F.sum("_s").alias("_s"),
        F.min("_d0").alias("first_date"), F.max("_d1").alias("last_date"),
        F.count(F.lit(1)).alias("reviewers"))
    return agg.select(
        "id", F.col("n_reviews").cast("bigint"), F.col("n_rated").cast("bigint"),
        F.when(F.col("n_rated") > 0, F.col("_s") / F.col("n_rated")).alias("avg_rating"),
        "first_date", "last_date", "reviewers")


def reviews_per_day(linked: DataFrame) -> DataFrame:
    """Daily review count, distinct restaurants and mean rating of dated linked reviews."""
    per_id = linked.where(F.col("date").isNotNull()).groupBy("date", "id").agg(
        F.sum("n").alias("_n"), _reviews_where(F.col("ratings").isNotNull()).alias("_nr"),
        _rating_sum().alias("_s"))
    agg = per_id.groupBy("date").agg(
        F.sum("_n").alias("n_reviews"), F.count(F.lit(1)).alias("n_restaurants"),
        F.sum("_nr").alias("_nr"), F.sum("_s").alias("_s"))
    return agg.select("date", F.col("n_reviews").cast("bigint"), "n_restaurants",
                      F.when(F.col("_nr") > 0, F.col("_s") / F.col("_nr")).alias("avg_rating"))


def rolling_rating_30d(linked: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day review count and mean rating per restaurant on each day it has reviews."""
    daily = _rated(linked).groupBy("id", "date").agg(
        F.sum("n").alias("_n"), _rating_sum().alias("_s"))
    w = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "id", "date", F.sum("_n").over(w).alias("n_30d"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_30d"))


def monthly_rating_change(linked: DataFrame) -> DataFrame:
    """Mean rating per restaurant and month, with the previous month that has ratings and the change."""
    monthly = _rated(linked).groupBy("id", F.trunc("date", "month").alias("month")).agg(
        (_rating_sum() / F.sum("n")).alias("avg_rating"))
    w = Window.partitionBy("id").orderBy("month")
    out = monthly.select(
        "id", "month", "avg_rating",
        F.lag("month").over(w).alias("prev_month"), F.lag("avg_rating").over(w).alias("prev_avg"))
    return out.withColumn("change", F.col("avg_rating") - F.col("prev_avg"))


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` reviewer names with most raw review rows, with their distinct restaurant count."""
    per_pair = reviews.where(F.col("user_name").isNotNull()).groupBy("user_name", "restaurant_name").agg(
        F.count(F.lit(1)).alias("_n"))
    per_user = per_pair.groupBy("user_name").agg(
        F.sum("_n").cast("bigint").alias("n_reviews"), F.count("restaurant_name").alias("n_restaurants"))
    top = per_user.orderBy(F.desc("n_reviews"), F.asc("user_name")).limit(k)
    w = Window.orderBy(F.desc("n_reviews"), F.asc("user_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_name", "n_reviews", "n_restaurants")


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct reviewer names per restaurant name."""
    return reviews.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("user_name", rsd).cast("bigint").alias("est_reviewers"))


def heavy_hitter_restaurants(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Restaurant names holding at least ``share`` of all review rows, with their row counts.

    Counts are exact: partial counts are combined map-side, so even a name holding a third
    of all rows costs one small record per task.
    """
    total = reviews.count()
    counts = reviews.where(F.col("restaurant_name").isNotNull()).groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(share * total))



# Reference SQL (DuckDB) over the raw views; ``curated`` is curated reviews without the pseudonym.
CURATED_CTES = f"""{LISTING_CTES},
curated AS (
  SELECT b.id,
    CASE WHEN regexp_full_match(trim(r.ratings), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
         THEN try_cast(trim(r.ratings) AS FLOAT) END AS ratings,
    {review_date_sql('r.timestamp')} AS date
  FROM reviews r JOIN restaurant_base b ON r.restaurant_name = b.name
),
rated AS (SELECT * FROM curated WHERE date IS NOT NULL AND ratings IS NOT NULL)"""

SENTIMENT_BY_MONTH_SQL = f"""WITH {CURATED_CTES}
SELECT id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_reviews,
  count(*) FILTER (WHERE ratings >= 4) / count(*) AS high_share,
  count(*) FILTER (WHERE ratings > 2 AND ratings < 4) / count(*) AS mid_share,
  count(*) FILTER (WHERE ratings <= 2) / count(*) AS low_share
FROM rated GROUP BY id, date_trunc('month', date)"""

REVIEWS_PER_DAY_SQL = f"""WITH {CURATED_CTES}
SELECT date, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT id) AS BIGINT) AS n_restaurants,
  avg(CAST(ratings AS DOUBLE)) AS avg_rating
FROM curated WHERE date IS NOT NULL GROUP BY date"""

ROLLING_RATING_30D_SQL = f"""WITH {CURATED_CTES},
daily AS (SELECT id, date, count(*) AS n, sum(CAST(ratings AS DOUBLE)) AS s FROM rated GROUP BY id, date)
SELECT id, date,
  CAST(sum(n) OVER w AS BIGINT) AS n_30d, sum(s) OVER w / sum(n) OVER w AS avg_30d
FROM daily WINDOW w AS (PARTITION BY id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

MONTHLY_RATING_CHANGE_SQL = f"""WITH {CURATED_CTES},
m AS (SELECT id, CAST(date_trunc('month', date) AS DATE) AS month, avg(CAST(ratings AS DOUBLE)) AS avg_rating
      FROM rated GROUP BY id, date_trunc('month', date))
SELECT id, month, avg_rating, lag(month) OVER w AS prev_month, lag(avg_rating) OVER w AS prev_avg,
  avg_rating - lag(avg_rating) OVER w AS change
FROM m WINDOW w AS (PARTITION BY id ORDER BY month)"""

TOP_REVIEWERS_SQL = """
WITH u AS (SELECT user_name, CAST(count(*) AS BIGINT) AS n_reviews,
             CAST(count(DISTINCT restaurant_name) AS BIGINT) AS n_restaurants
           FROM reviews WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_name) AS INTEGER) AS rank, user_name, n_reviews,
  n_restaurants
FROM u ORDER BY n_reviews DESC, user_name LIMIT 100"""


def rating_divergence(base: DataFrame, linked: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per restaurant id: listing stars, mean review rating and mean delivery rating, and their gaps.

    A listing whose stars sit far above what its own reviewers give is a trust problem worth
    flagging.  Reviews and menu headers are reduced to one row per id before the joins.
    """
    stars = base.groupBy("id").agg(F.avg(F.col("stars").cast("double")).alias("stars"))
    rated = _reviews_where(F.col("ratings").isNotNull())
    reviews = linked.groupBy("id").agg(
        F.sum("n").alias("n_reviews"), F.when(rated > 0, _rating_sum() / rated).alias("review_rating"))
    delivery = restaurants.groupBy("id").agg(F.avg(F.col("delivery_rating").cast("double")).alias("delivery_rating"))
    out = stars.join(reviews, "id", "inner").join(delivery, "id", "left")
    return out.select(
        "id", "stars", "review_rating", "delivery_rating", "n_reviews",
        (F.col("stars") - F.col("review_rating")).alias("stars_minus_reviews"),
        (F.col("delivery_rating") - F.col("review_rating")).alias("delivery_minus_reviews"))

RATING_DIVERGENCE_SQL = f"""WITH {CURATED_CTES},
{opening_hours_ctes("food_items")},
s AS (SELECT id, avg(CAST(stars AS DOUBLE)) AS stars FROM restaurant_base GROUP BY id),
v AS (SELECT id, CAST(count(*) AS BIGINT) AS n_reviews, avg(CAST(ratings AS DOUBLE)) AS review_rating
      FROM curated GROUP BY id),
hd AS (SELECT DISTINCT name, address, opening_time, closing_time,
    CASE WHEN regexp_full_match(trim(no_of_reviews), '[+-]?[0-9]+(\\.[0-9]+)?')
      THEN try_cast(regexp_extract(trim(no_of_reviews), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS no_of_reviews,
    CASE WHEN regexp_full_match(trim(delivery_rating), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
      THEN try_cast(trim(delivery_rating) AS FLOAT) END AS delivery_rating FROM _hours),
rs AS (SELECT DISTINCT b.id, b.name, h.address, h.opening_time, h.closing_time, h.no_of_reviews, h.delivery_rating,
         b.url, b.discount_id, b.orders_placed, b.stars, b.cost_for_one
       FROM restaurant_base b JOIN hd h ON b.name = h.name),
d AS (SELECT id, avg(CAST(delivery_rating AS DOUBLE)) AS delivery_rating FROM rs GROUP BY id)
SELECT s.id, s.stars, v.review_rating, d.delivery_rating, v.n_reviews,
  s.stars - v.review_rating AS stars_minus_reviews, d.delivery_rating - v.review_rating AS delivery_minus_reviews
FROM s JOIN v ON s.id = v.id LEFT JOIN d ON s.id = d.id"""


def review_gaps(linked: DataFrame) -> DataFrame:
    """Per restaurant and month: days with reviews and the mean and longest gap since the previous review day.

    Reviews are first reduced to distinct (restaurant, day) pairs, so the window sees at most
    one row per restaurant and day however many reviews a popular restaurant receives.
    """
    days = linked.where(F.col("date").isNotNull()).select("id", "date").distinct()
    w = Window.partitionBy("id").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy("id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("review_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"))

REVIEW_GAPS_SQL = f"""WITH {CURATED_CTES},
d AS (SELECT DISTINCT id, date FROM curated WHERE date IS NOT NULL),
g AS (SELECT id, date, date - lag(date) OVER (PARTITION BY id ORDER BY date) AS gap FROM d)
SELECT id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS review_days,
  avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY id, date_trunc('month', date)"""
