"""Schemas of the raw tables, page table, review payload and curated tables."""

from pyspark.sql import types as T

RESTAURANT_INFO_COLUMNS = [
    "id", "name", "url", "discount", "categories", "cost", "orders_placed", "stars", "timings",
]
FOOD_ITEMS_COLUMNS = [
    "id", "name", "address", "url", "timings", "no_of_reviews", "delivery_rating",
    "item_name", "item_cost", "item_description", "veg_non_veg",
]
REVIEWS_COLUMNS = ["id", "restaurant_name", "user_name", "reviews", "timestamp", "ratings", "type"]

# Column lists of the three raw tables, in table order, keyed by table name.
RAW_TABLE_COLUMNS = {
    "restaurant_info": RESTAURANT_INFO_COLUMNS,
    "food_items": FOOD_ITEMS_COLUMNS,
    "reviews": REVIEWS_COLUMNS,
}


def raw_schema(table: str) -> T.StructType:
    """Spark schema of a raw table: ``id BIGINT`` and every other column STRING."""
    cols = RAW_TABLE_COLUMNS[table]
    return T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in cols[1:]]
    )


REVIEW_ENTRY = T.StructType([
    T.StructField("userName", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("ratingV2Text", T.StringType()),
    T.StructField("ratingV2", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

RESTAURANT_SECTION = T.StructType([
    T.StructField("sections", T.StructType([
        T.StructField("SECTION_BASIC_INFO", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("SECTION_REVIEWS", T.StructType([T.StructField("numberOfPages", T.StringType())])),
    ])),
])

# The state object embedded in review pages, as far as the extractors read it.
REVIEW_PAYLOAD = T.StructType([
    T.StructField("pages", T.StructType([
        T.StructField("current", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("restaurant", T.MapType(T.StringType(), RESTAURANT_SECTION)),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("REVIEWS", T.MapType(T.StringType(), REVIEW_ENTRY)),
    ])),
])
