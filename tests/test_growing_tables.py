"""Jobs that go on from earlier runs, and dish mentions in reviews, with worked-out rows and plain versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest
import regex

from menulake.analytics.mentions import dish_review_ratings
from menulake.analytics.quality import REVIEW_CONTENT
from menulake.jobs import crawl
from menulake.schemas import RAW_TABLE_COLUMNS
from menulake.sources.append import commit_rows, with_committed
from menulake.sources.tables import read_table

MENU = "name string, item_name string"
REVIEW = "id long, restaurant_name string, user_name string, reviews string, timestamp string, ratings string, type string"


def test_dish_mentions_by_whole_words_in_order(spark):
    menu = [("A", d) for d in ("Paneer Tikka", "paneer-tikka", "Paneer Tikka Roll", "Roll", "Dal", "!!", None)] + [("B", "Dal"), (None, "Dal")]
    texts = [("A", "The PANEER<br/>tikka, roll was fine", " 4 "), ("A", "Tikka paneer. Rolls! Dalmatian", "5"), ("A", "dal dal DAL", "n/a"),
             ("A", None, "1"), ("B", "<dal> only in markup", "2"), (None, "dal", "3")]
    rows = [(i, n, "u", t, "x", r, "Good") for i, (n, t, r) in enumerate(texts + texts[:1])]  # the last is a copy under a new id
    got = dish_review_ratings(spark.createDataFrame(menu, MENU), spark.createDataFrame(rows, REVIEW))
    assert sorted(map(tuple, got.collect())) == [
        ("A", "Dal", 1, 0, None), ("A", "Paneer Tikka", 1, 1, 4.0), ("A", "Paneer Tikka Roll", 1, 1, 4.0),
        ("A", "Roll", 1, 1, 4.0), ("A", "paneer-tikka", 1, 1, 4.0)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dish_mentions_match_a_plain_search(spark, data_root, sf):
    food_items, reviews = (read_table(spark, os.path.join(data_root, sf), t) for t in ("food_items", "reviews"))
    words = lambda text: f" {' '.join(regex.findall(r'[\p{L}\p{M}\p{Nd}]+', text.lower()))} "
    said = defaultdict(list)
    for r in reviews.select(*REVIEW_CONTENT).distinct().collect():
        if r.reviews is not None:
            said[r.restaurant_name].append((words(regex.sub("<[^>]*>", " ", r.reviews)), r.ratings))
    want = {}
    for name, dish in food_items.select("name", "item_name").distinct().collect():
        if name is not None and dish is not None and words(dish).strip():
            hits = [r for text, r in said[name] if words(dish) in text]
            rated = [float(r) for r in hits if r and regex.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", r)]
            if hits:
                want[name, dish] = (len(hits), len(rated), round(sum(rated) / len(rated), 9) if rated else None)
    got = {(r.name, r.item_name): (r.n_mentions, r.n_rated, r.avg_rating if r.avg_rating is None else round(r.avg_rating, 9))
           for r in dish_review_ratings(food_items, reviews).collect()}
    assert got == want and want


def test_rows_are_committed_to_several_tables_at_once(spark, tmp_path):
    a, b = spark.createDataFrame([(1, "x")], "id long, v string"), spark.createDataFrame([(1,)], "id long")
    log = str(tmp_path / "log")
    assert with_committed(a, log, "a").count() == 1
    commit_rows(log, {"a": a, "b": b})
    commit_rows(log, {"a": a.unionByName(a)})
    assert (with_committed(a, log, "a").count(), with_committed(b, log, "b").count(), with_committed(a, log, "c").count()) == (4, 2, 1)


def test_crawl_goes_on_from_the_grown_tables(spark, data_root, tmp_path):
    lake, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "crawl")
    counts = lambda df: {(r.round, r.table_name): r.row_count for r in df.collect()}
    at_once = counts(crawl.crawl_and_curate(spark, lake))
    first, second = (counts(crawl.crawl_and_curate(spark, lake, target, rounds=1)) for _ in range(2))
    assert at_once == first | {(2, name): n for (_, name), n in second.items()}
    given = read_table(spark, lake, "restaurant_info").count()
    cards = first[1, "raw.restaurant_info"] - given
    assert cards > 0 and second[1, "raw.restaurant_info"] == given + 2 * cards  # cards are added again, nothing is lost
    for name in RAW_TABLE_COLUMNS:
        grown = with_committed(read_table(spark, lake, name), f"{target}/raw", name)
        new = grown.join(read_table(spark, lake, name), "id", "left_anti")
        assert new.count() == new.select("id").distinct().count()


PAGE = """<h1 class="mp-name hd1">{name}</h1><a class="mp-addr" href="m">Street</a>
<div class="mp-dish"><h4>{dish}</h4><span class="mp-price">1</span></div>"""  # made up for the test


def test_menus_are_read_again_when_their_page_is_newer(spark, tmp_path):
    day = lambda n: dt.datetime(2023, 2, n)
    lake = str(tmp_path)
    url = lambda slug: f"https://www.example.com/c/{slug}/order"
    tables = {
        "restaurant_info": ([(1, "A", "/c/a/order"), (2, "A", "/c/a/order"), (3, "B", "/c/b/order"), (4, "New", "/c/n/order"), (5, "Gone", "/c/g/order")], "id long, name string, url string"),
        "food_items": ([(10, "A", "old"), (11, "A", "old"), (12, "B", "old"), (13, "Gone", "old")], "id long, name string, item_name string"),
        "menu_scrapes": ([(10, day(1)), (11, day(3)), (12, day(5)), (13, day(1))], "item_id long, scraped_at timestamp"),
        "web_pages": ([(url("a"), PAGE.format(name="A", dish="older"), day(4)), (url("a"), PAGE.format(name="A", dish="newest"), day(6)),
                       (url("b"), PAGE.format(name="B", dish="same"), day(5)), (url("n"), PAGE.format(name="New", dish="first"), day(6)),
                       (url("g"), PAGE.format(name="Gone", dish="older"), day(2)), (url("g"), "Page not found", day(3))], "url string, html string, fetched_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        for c in RAW_TABLE_COLUMNS.get(name, []):
            df = df if c in df.columns else df.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
        df.write.parquet(f"{lake}/{name}.parquet")
    got = crawl.refresh_stale_menus(spark, lake, f"{lake}/target").collect()
    assert [(r.listing_url, r.pos, r.scraped_at, r.name, r.item_name) for r in got] == [("/c/a/order", 0, day(6), "A", "newest")]
    scrapes = with_committed(read_table(spark, lake, "menu_scrapes"), f"{lake}/target/raw", "menu_scrapes")
    assert scrapes.where("item_id = 14").first().scraped_at == day(6)
    assert crawl.refresh_stale_menus(spark, lake, f"{lake}/target").count() == 0
