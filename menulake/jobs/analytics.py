"""Analysis jobs over the lake: cuisines, dishes, ratings, reviewers and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.analytics import also_reviewed as shared_reviewers
from menulake.analytics import cube, cuisines, date_ranges, dishes, mart, mentions, misspelled, quality, ratings, terms
from menulake.analytics.chains import chain_clusters
from menulake.jobs.curation import raw_from_catalog
from menulake.operators.similarity import near_duplicate_pairs
from menulake.plans import listings as L
from menulake.plans import menus as M
from menulake.plans.extraction import review_entries
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder


def _listings(spark: SparkSession, data_dir: str) -> L.CuratedListings:
    return L.curate_listings(read_table(spark, data_dir, "restaurant_info"))


def _base_and_bridge(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out = _listings(spark, data_dir)
    return out.restaurant_base, out.categories


def _items(spark: SparkSession, data_dir: str, base: DataFrame) -> DataFrame:
    return M.link_items(read_table(spark, data_dir, "food_items"), base)


def _distinct_items(spark: SparkSession, data_dir: str, base: DataFrame, *used: str) -> DataFrame:
    """Items with the columns ``used`` alone; repeats go before menus and listings of one name are paired."""
    dishes = read_table(spark, data_dir, "food_items").select("name", *used).distinct()
    unused = {c: F.lit(None).cast("string") for c in M.ITEM_COLUMNS if c not in (*used, "restaurant_id")}
    return M.link_items(dishes.withColumns(unused), base.select("id", "name").distinct()).select("restaurant_id", *used)


def _linked_ratings(spark: SparkSession, data_dir: str, by_user: bool = False) -> DataFrame:
    base, _ = _base_and_bridge(spark, data_dir)
    return ratings.linked_ratings(read_table(spark, data_dir, "reviews"), base, by_user)


def cuisine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants, mean cost for one and discounted restaurants per cuisine."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return cuisines.cuisine_summary(bridge, base)


def market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants and orders per cuisine and price band, empty combinations included."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return cuisines.market_gaps(bridge, base)


def top_rated_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated listed restaurants of each city."""
    base, _ = _base_and_bridge(spark, data_dir)
    return cuisines.top_rated_per_city(base)


def popular_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten dishes per cuisine by orders placed at the restaurants serving them."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return dishes.popular_dishes(_distinct_items(spark, data_dir, base, "item_name"), bridge, base)


def dish_price_stats_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact dish price statistics per cuisine."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return dishes.dish_price_stats(_distinct_items(spark, data_dir, base, "id", "item_name", "item_cost"), bridge)


def approx_dish_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate dish price deciles per cuisine."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return dishes.approx_dish_price_quantiles(_distinct_items(spark, data_dir, base, "id", "item_name", "item_cost"), bridge)


def cheapest_dishes_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest dishes of each cuisine."""
    base, bridge = _base_and_bridge(spark, data_dir)
    return dishes.cheapest_dishes(_distinct_items(spark, data_dir, base, "id", "item_name", "item_cost"), bridge)


def veg_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vegetarian share of each linked restaurant's menu."""
    base, _ = _base_and_bridge(spark, data_dir)
    return dishes.veg_share(_items(spark, data_dir, base))


def dish_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes with more than one price under one restaurant name."""
    return dishes.dish_price_variants(read_table(spark, data_dir, "food_items"))


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of dish prices between successive scrapes of a menu."""
    return dishes.menu_price_changes(read_table(spark, data_dir, "food_items"), read_table(spark, data_dir, "menu_scrapes"))


def dish_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a restaurant's reviews mention each dish on its menu, and their mean rating."""
    return mentions.dish_review_ratings(read_table(spark, data_dir, "food_items"), read_table(spark, data_dir, "reviews"))


def restaurant_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per listed restaurant, written to the lake."""
    wide = mart.restaurant_mart(_listings(spark, data_dir), read_table(spark, data_dir, "food_items"),
                                read_table(spark, data_dir, "reviews"))
    return write_and_reload(wide, f"{run_folder(spark, 'restaurant_mart')}/restaurant_mart")


def open_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants open at 21:30."""
    base, _ = _base_and_bridge(spark, data_dir)
    restaurants = M.enrich_restaurants(read_table(spark, data_dir, "food_items"), base)
    hours = restaurants.select("id", "name", "opening_time", "closing_time")
    return dishes.open_at_time(write_and_reload(hours, f"{run_folder(spark, 'opening_hours')}/restaurants"))


def sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, middle and low rating shares per restaurant and month."""
    return ratings.sentiment_by_month(_linked_ratings(spark, data_dir))


def restaurant_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume, mean rating, date span and reviewers per restaurant."""
    return ratings.restaurant_review_stats(_linked_ratings(spark, data_dir, by_user=True))


def reviews_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review volume and mean rating."""
    return ratings.reviews_per_day(_linked_ratings(spark, data_dir))


def rolling_rating_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean rating per restaurant and review day."""
    return ratings.rolling_rating_30d(_linked_ratings(spark, data_dir))


def monthly_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each restaurant's mean rating."""
    return ratings.monthly_rating_change(_linked_ratings(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most active reviewer names."""
    return ratings.top_reviewers(read_table(spark, data_dir, "reviews"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per restaurant name."""
    return ratings.approx_distinct_reviewers(read_table(spark, data_dir, "reviews"))


def approx_top_reviewed_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant names holding at least 1% of all reviews."""
    return ratings.heavy_hitter_restaurants(read_table(spark, data_dir, "reviews"))


def exact_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in each raw table."""
    tables = {t: read_table(spark, data_dir, t) for t in ("restaurant_info", "food_items", "reviews")}
    return quality.exact_repeated_rows(tables)


def dedup_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with re-scraped copies collapsed, written to the lake."""
    deduped = quality.dedup_reviews(raw_from_catalog(spark, data_dir, "reviews"))
    return write_and_reload(deduped, f"{run_folder(spark, 'dedup_raw_reviews')}/reviews_dedup")


def latest_listing_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent listing card per listing url."""
    return quality.latest_listing_per_url(read_table(spark, data_dir, "restaurant_info"))


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent stored fetch per url."""
    return quality.latest_page_per_url(read_table(spark, data_dir, "web_pages"))


def shared_name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing each listing name in the three raw tables."""
    t = {n: read_table(spark, data_dir, n) for n in ("restaurant_info", "food_items", "reviews")}
    return quality.shared_name_fanout(t["restaurant_info"], t["food_items"], t["reviews"])


def name_spelling_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing names that match menu or review names only after normalising spelling."""
    t = {n: read_table(spark, data_dir, n) for n in ("restaurant_info", "food_items", "reviews")}
    return quality.name_spelling_mismatches(t["restaurant_info"], t["food_items"], t["reviews"])


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer pseudonyms shared by different user names."""
    return quality.pseudonym_collisions(read_table(spark, data_dir, "reviews"))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present-but-unparseable values per parsed raw column."""
    t = {n: read_table(spark, data_dir, n) for n in ("restaurant_info", "food_items", "reviews")}
    return quality.parse_failure_report(t["restaurant_info"], t["food_items"], t["reviews"])


def restaurant_chain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids grouped into chains linked by shared names or urls."""
    return chain_clusters(read_table(spark, data_dir, "restaurant_info"))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different review texts with word 3-gram Jaccard similarity of at least 0.8."""
    return near_duplicate_pairs(read_table(spark, data_dir, "reviews"), "reviews")


def review_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review texts with the number of rated reviews containing them and their mean rating."""
    return terms.review_term_ratings(read_table(spark, data_dir, "reviews"))


def rating_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing stars against review and delivery ratings per reviewed restaurant."""
    base, _ = _base_and_bridge(spark, data_dir)
    linked = _linked_ratings(spark, data_dir)
    restaurants = M.enrich_restaurants(read_table(spark, data_dir, "food_items"), base)
    return ratings.rating_divergence(base, linked, restaurants)


def review_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review days and gaps between them per restaurant and month."""
    return ratings.review_gaps(_linked_ratings(spark, data_dir))


def review_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and rating by city, cuisine and month with all subtotals, written to the lake."""
    rows = cube.review_cube(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "restaurant_info"))
    return write_and_reload(rows, f"{run_folder(spark, 'review_cube')}/review_cube")


def review_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which each stored review can have been written, from the date phrases of all its fetches."""
    return date_ranges.review_date_ranges(review_entries(read_table(spark, data_dir, "web_pages")))


def misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu and review names that no listing has, with the listing names one or two letters away."""
    return misspelled.misspelled_names(*[read_table(spark, data_dir, t) for t in ("restaurant_info", "food_items", "reviews")])


def also_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant, the ten others whose reviewers overlap most with its own."""
    return shared_reviewers.also_reviewed(read_table(spark, data_dir, "reviews"))
