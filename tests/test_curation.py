"""Curation plans on small hand-built tables (names and values are made up for the tests)."""

from pyspark.sql import functions as F

from menulake.operators import frontier
from menulake.plans import listings as L
from menulake.schemas import raw_schema


def listings_df(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, raw_schema("restaurant_info"))


def test_discount_dimension_and_ids(spark):
    labels = ["50percent OFF", "30 min", "NULL", None, "10percent OFF", "50percent OFF"]
    df = listings_df(spark, [(i + 1, f"R{i}", f"/t/r{i}/order", d) for i, d in enumerate(labels)])
    out = L.curate_listings(df)
    dim = [(r["id"], r["discount"]) for r in out.discounts.orderBy("id").collect()]
    assert dim == [(1, None), (2, "10percent OFF"), (3, "50percent OFF"), (4, "NULL")]
    ids = {r["id"]: r["discount_id"] for r in out.restaurant_base.collect()}
    assert ids == {1: 3, 2: None, 3: 4, 4: None, 5: 2, 6: 3}
    assert dict(out.restaurant_base.dtypes)["discount_id"] == "int"


def test_category_bridge(spark):
    df = listings_df(spark, [(1, "A", "/a", None, "Biryani, Chinese"), (2, "B", "/b", None, "Cafe,Bakery"),
                             (3, "C", "/c", None, "Cafe, Cafe"), (4, "D", "/d", None, ""),
                             (5, "E", "/e", None, None), (6, "F", "/f", None, "Tea, ")])
    got = sorted((r[0], r[1]) for r in L.category_bridge(df).collect())
    assert got == [(1, "Biryani"), (1, "Chinese"), (2, "Cafe,Bakery"), (3, "Cafe"), (3, "Cafe"), (4, ""),
                   (6, ""), (6, "Tea")]


def shared_name_tables(spark):
    listings = listings_df(spark, [(1, "A", "/a1"), (2, "A", "/a2"), (3, "B", "/b")])
    fi_rows = [
        (10, "A", "addr 1", "u", "11am – 11pm", "5", "4.0", "Dosa", "₹100", "d", "veg"),
        (11, "A", "addr 1", "u", "11am – 11pm", "5", "4.0", "Idli", "₹50", "d", "veg"),
        (12, "A", "addr 2", "u", "9am – 9pm", "7", "3.9", "Vada", "₹1,049", "d", "veg"),
        (13, "Z", "addr z", "u", "9am – 9pm", "7", "3.9", "Tea", "₹20", "d", "veg"),
    ]
    food_items = spark.createDataFrame(fi_rows, raw_schema("food_items"))
    reviews = spark.createDataFrame(
        [(20, "A", "u1", "ok", "yesterday", "4", "Good"), (21, "B", "u2", "ok", "yesterday", "5", "Excellent"),
         (22, "Z", "u3", "ok", "yesterday", "1", "Poor")], raw_schema("reviews"))
    return listings, food_items, reviews


def test_pending_work_has_sql_not_in_semantics(spark):
    listings = listings_df(spark, [(1, "A", "/a"), (2, "B", "/b"), (3, None, "/n")])

    def loaded(names):
        return spark.createDataFrame([(n,) for n in names], "name string")

    def pending(names):
        return sorted(r["url"] for r in frontier.pending_menu_urls(listings, loaded(names)).collect())

    assert pending([]) == ["/a", "/b", "/n"]
    assert pending(["A"]) == ["/b"]
    assert pending(["A", None]) == []


def test_pending_review_positions(spark):
    listings = listings_df(spark, [(1, "A", "/a"), (2, "B", "/c"), (3, "C", None), (4, "D", "/b"), (5, "E", "/c")])
    reviews = spark.createDataFrame([("Z",)], "restaurant_name string")
    got = [(r["url"], r["pos"]) for r in frontier.pending_review_urls(listings, reviews).orderBy("pos").collect()]
    assert got == [("/c", 1), ("/c", 2), ("/b", 3), ("/a", 4), (None, 5)]
