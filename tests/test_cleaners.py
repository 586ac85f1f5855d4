"""Column cleaners on hand-written cases (all inputs below are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from menulake.functions import dates, numbers, text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cost_for_one(spark):
    got = one_col(spark, ["₹200 for one", "₹1,200 for one", "₹99.5 for one", "250 for one", "NULL", None],
                  numbers.cost_for_one)
    assert got == [200, None, 99, 50, None, None]


def test_orders_placed(spark):
    got = one_col(spark, ["1200+ orders placed recently", "1,200+ orders", "Follows safety measures", None,
                          "99999999999+ orders"], numbers.orders_placed)
    assert got == [1200, None, None, None, None]


def test_stars(spark):
    got = one_col(spark, ["4.1", "4.1 stars", "4.1/5", "New", "-", None], numbers.stars)
    assert [None if g is None else round(g, 4) for g in got] == [4.1, 4.1, None, None, None, None]


def test_item_cost_and_counts(spark):
    assert one_col(spark, ["₹149.50", "₹1,049", "149", " ₹80 "], numbers.item_cost) == [149.5, None, 149.0, 80.0]
    assert one_col(spark, ["812", "1,234", "12.3K", "None", " 7.9 ", "-3"], numbers.lenient_int) == [
        812, None, None, None, 7, -3]


def test_text_cleaners(spark):
    assert one_col(spark, ["50% OFF"], text.spell_percent) == ["50percent OFF"]
    assert one_col(spark, ["Juice (100%)"], text.sanitize_menu_text) == ["Juice (100  "]
    assert one_col(spark, ['"Top" (100%)'], text.sanitize_review_text) == ["Top  100percent "]
    assert one_col(spark, ["Good<br/>food &amp; tea", "1 < 2 and 3 > 2", "a < b"], text.strip_tags) == [
        "Goodfood &amp; tea", "1  2", "a < b"]
    assert one_col(spark, ["Asha", None], text.pseudonymize_user) == [2060294295, 42]
    assert one_col(spark, ["/town/spice-hut/order", "/town/border-cafe/order"],
                   lambda c: text.review_url(c, "")) == ["/town/spice-hut/reviews", "/town/b-cafe/reviews"]
    assert one_col(spark, ["reviews/2023/part.v1.csv", "a.csv"], text.lake_object_key) == [
        "reviews/part.parquet", "a.csv/a.parquet"]


HOURS_CASES = [
    ("11am – 11pm (Today)", (11, 0), (23, 0)),
    ("7:30am – 10:45pm", (7, 30), (22, 45)),
    ("12noon – 3:30pm, 7pm – 12midnight (Today)", (12, 0), (0, 0)),
    ("12:30pm – 2am", (12, 30), (2, 0)),
    ("6pm – 12:30am", (18, 0), (12, 30)),
    ("24 Hours (Today)", (0, 0), None),
    ("Opens at 9am", (9, 0), None),
    ("Opens tomorrow at 6:30pm", (18, 30), None),
    ("Opens on Sunday at 12noon", (12, 0), None),
    ("11AM – 11PM", None, None),
    ("None", None, None),
    ("Opens on Monday at 11am", None, None),
    ("11am - 11pm", None, None),
    ("11am – 3pm, 7pm", (11, 0), None),
    (None, None, None),
]


def _secs(v):
    return None if v is None else v[0] * 3600 + v[1] * 60


DATE_CASES = [
    ("yesterday", dt.date(2023, 2, 14)), ("20 days ago", dt.date(2023, 1, 26)),
    ("one month ago", dt.date(2023, 1, 15)), ("3 months ago", dt.date(2022, 11, 15)),
    ("30 hours ago", dt.date(2023, 2, 15)), ("an hour ago", dt.date(2023, 2, 15)),
    ("a month ago", None), ("5 minutes ago", None), ("2 years ago", None),
    ("Dec 05, 2022", dt.date(2022, 12, 5)), ("Dec 05 2022", dt.date(2022, 12, 5)),
    ("dec 05, 2022", None), ("Dec 5, 2022", None), ("just now", None), (None, None),
    ("Feb 30, 2022", None), ("99999999999 days ago", None), ("Jan 01, 22", None),
]


def test_review_dates(spark):
    got = one_col(spark, [c[0] for c in DATE_CASES], dates.review_date)
    assert got == [c[1] for c in DATE_CASES]


def test_any_amount_of_days_or_months_within_the_calendar(spark):
    phrases = ["710000 days ago", "-2000000 days ago", "24200 months ago", "-2147483648 days ago", "99999999999 months ago",
               "738000 days ago", "738565 days ago"]
    got = one_col(spark, phrases, dates.review_date)
    day = dates.DEFAULT_ANCHOR
    assert got == [day - dt.timedelta(710000), day + dt.timedelta(2000000), dt.date(6, 6, 15), None, None,
                   day - dt.timedelta(738000), dt.date(1, 1, 1) if day.toordinal() == 738566 else None]
