"""Analyses on small tables made up for the tests, with results worked out by hand."""

import datetime as dt

from menulake.analytics import cuisines, dishes, mart, ratings
from menulake.plans.listings import curate_listings

LISTING = "id long, name string, url string, discount string, categories string, cost string, orders_placed string, stars string, timings string"
MENU = ("id long, name string, address string, url string, timings string, no_of_reviews string, delivery_rating string, "
        "item_name string, item_cost string, item_description string, veg_non_veg string")
REVIEW = "id long, restaurant_name string, user_name string, reviews string, timestamp string, ratings string, type string"


def _listings(spark):
    rows = [(1, "A", "/a/order", "50percent OFF", "Pizza, Cafe", "₹200 for one", "1200+ orders", "4.1", ""),
            (1, "A", "/a/order", "50percent OFF", "Pizza, Cafe", "₹200 for one", "1200+ orders", "4.1", ""),
            (2, "A", "/a2/order", "32 min", "Pizza", "₹400 for one", "x", "New", ""),
            (3, None, None, None, None, None, None, None, None)]
    return curate_listings(spark.createDataFrame(rows, LISTING))


def _menu(spark, rows):
    return spark.createDataFrame([(i, n, "", "", "", "", "", d, c, "", " ") for i, n, d, c in rows], MENU)


def test_cuisine_summary(spark):
    out = _listings(spark)
    got = {r["category"]: tuple(r)[1:] for r in cuisines.cuisine_summary(out.categories, out.restaurant_base).collect()}
    assert got["Pizza"] == (2, 300.0, 1)


def test_restaurant_mart(spark):
    menu = _menu(spark, [(1, "A", "Tea", "₹10"), (2, "A", "Tea", "₹12"), (3, "A", None, "₹99"), (4, "B", "Soup", "₹5")])
    reviews = spark.createDataFrame([(1, "A", "u", "t", "1 days ago", "4", "Good"), (2, "A", "v", "t", "None", "", "Good")], REVIEW)
    rows = mart.restaurant_mart(_listings(spark), menu, reviews).orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2, 3]
    assert rows[0]["discount"] == "50percent OFF" and rows[1]["discount"] is None
    # The first listing was delivered twice, so its curated reviews count twice.
    day = dt.date(2023, 2, 14)
    assert tuple(rows[0])[8:] == (1, 10.0, 99.0, 4, 2, 4.0, day) and tuple(rows[1])[8:] == (1, 10.0, 99.0, 2, 1, 4.0, day)
    assert tuple(rows[2])[8:] == (0, None, None, 0, 0, None, None) and rows[2]["cuisines"] == []


def test_menu_price_changes(spark):
    menu = _menu(spark, [(1, "A", "Tea", "₹10"), (2, "A", "Tea", "₹12"), (3, "A", "Tea", "₹11"), (4, "A", "Tea", "₹1,049"),
                         (5, "A", "Tea", "₹11"), (6, "A", "Tea", "₹9"), (7, "A", None, "₹9"), (8, "A", "Tea", "₹1")])
    day = lambda n: dt.datetime(2023, 2, n)
    scrapes = spark.createDataFrame([(1, day(1)), (2, day(1)), (3, day(2)), (4, day(3)), (5, day(4)), (6, day(5)), (7, day(6))],
                                    "item_id long, scraped_at timestamp")
    got = sorted(map(tuple, dishes.menu_price_changes(menu, scrapes).collect()), key=lambda r: r[3])
    assert got == [("A", "Tea", day(1), day(2), 10.0, 11.0), ("A", "Tea", day(4), day(5), 11.0, 9.0)]


def test_rolling_rating(spark):
    days = [(1, dt.date(2023, 1, 1), 5.0, 2), (1, dt.date(2023, 1, 30), 2.0, 1), (1, dt.date(2023, 1, 31), 1.0, 1), (1, None, 1.0, 1)]
    linked = spark.createDataFrame(days, "id long, date date, ratings float, n long")
    got = [tuple(r)[2:] for r in ratings.rolling_rating_30d(linked).orderBy("date").collect()]
    assert got == [(2, 5.0), (3, 4.0), (2, 1.5)]


def _clock(t):
    return t and (t.hour, t.minute)
