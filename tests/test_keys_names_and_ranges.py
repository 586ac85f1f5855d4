"""Lasting ids, mistyped names, date ranges, typed exports and branches, with worked-out rows and plain versions."""

import datetime as dt
import os
import random

import pytest

from menulake.analytics.date_ranges import review_date_ranges
from menulake.analytics.misspelled import close_names, misspelled_names
from menulake.sources import typed_files


def test_date_ranges_of_phrases(spark):
    at = dt.datetime(2023, 3, 31, 23, 59)
    d = dt.date
    phrases = {"2 days ago": (d(2023, 3, 29),) * 2, "yesterday": (d(2023, 3, 30),) * 2, "5 minutes ago": (d(2023, 3, 31),) * 2,
               "a week ago": (d(2023, 3, 18), d(2023, 3, 24)), "one month ago": (d(2023, 2, 1), d(2023, 2, 28)),
               "2 years ago": (d(2020, 4, 1), d(2021, 3, 31)), "Dec 5, 2022": (d(2022, 12, 5),) * 2, "just now": (None, None),
               "1000 days ago": (None, None), "+2 days ago": (None, None), None: (None, None)}
    schema = "url string, fetched_at timestamp, review_key string, timestamp string"
    rows = [("p?page=1", at, str(i), phrase) for i, phrase in enumerate(phrases)]
    got = {r.review_key: r for r in review_date_ranges(spark.createDataFrame(rows, schema)).collect()}
    for i, (first, last) in enumerate(phrases.values()):
        assert tuple(got[str(i)])[2:] == (int(first is not None), first, last, False)
    later = dt.datetime(2023, 4, 10)
    rows = [("p?page=1", at, "a", "a week ago"), ("p?page=2", later, "a", "3 weeks ago"), ("p", later, "a", "None"),
            ("p", at, "b", "a week ago"), ("p", later, "b", "yesterday")]
    got = sorted(map(tuple, review_date_ranges(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("p", "a", 2, d(2023, 3, 18), d(2023, 3, 20), False), ("p", "b", 2, None, None, True)]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    rng = random.Random(5)
    names = {"", "a", "ab", "ba", "é", "héé"}
    for n in (3, 5, 12, 33, 34, 35, 36, 37, 38, 39, 60):
        for _ in range(4):
            name = [rng.choice("abé ") for _ in range(n)]
            names.add("".join(name))
            for _ in range(6):  # one to three edits
                copy = name.copy()
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(copy))
                    copy[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
                names.add("".join(copy))
    names = sorted(names)
    left, right = (spark.createDataFrame([(n,) for n in names], f"{c} string") for c in ("_left", "_right"))
    want = {(a, b, distance(a, b)) for a in names for b in names if abs(len(a) - len(b)) < 3 and 0 < distance(a, b) < 3}
    assert sorted(map(tuple, close_names(left, right).collect())) == sorted(want)


def test_names_that_some_listing_has_are_not_misspelled(spark):
    listings = spark.createDataFrame([("Blue Door",), ("Blue  doors",), ("100% Veg",), (None,)], "name string")
    menus = spark.createDataFrame([("BLUE DOOR",), ("Blue Dor",), ("Blue Dor",), ("Far Away",), (None,)], "name string")
    reviews = spark.createDataFrame([("100 percent vge",)], "restaurant_name string")
    assert sorted(map(tuple, misspelled_names(listings, menus, reviews).collect())) == [
        ("menu", "Blue Dor", "Blue  doors", 2, 2), ("menu", "Blue Dor", "Blue Door", 1, 2), ("review", "100 percent vge", "100% Veg", 2, 1)]


def test_typed_files_lose_no_text(spark, tmp_path):
    columns = ["id", "whole", "mixed", "text", "empty"]
    files = {"t/a.parquet": [["1", "5", "4", "4.10", None], ["2", "-0", "07", "1", None]],
             "t/b.parquet": [["3", "6", "4.5", "x", None], ["4", None, "-0", "", None]],
             "t/c.parquet": [["9223372036854775808", "0.5", "12", "7", None]], "t/d.parquet": [["5", "123456789012345", "4", "2.50", None]]}
    rows = spark.createDataFrame([(k, v) for k, vs in files.items() for v in vs], "lake_key string, values array<string>")
    types = typed_files.infer_types(rows.selectExpr("lake_key", "posexplode(values) AS (pos, value)")).checkpoint()
    table = dict(types.select("pos", "table_type").distinct().collect())
    assert table == {0: "string", 1: "double", 2: "string", 3: "string"}
    written = typed_files.write_typed(rows, columns, types, str(tmp_path / "t"))
    typed_files.register_typed(spark, "t", "typed_test", columns, [table.get(i, "string") for i in range(5)], written)
    stored = spark.table("typed_test.t")
    want = sorted((k, r[0], None if r[1] is None else float(r[1]), *r[2:]) for k, vs in files.items() for r in vs)
    assert sorted(tuple(r) for r in stored.select("lake_key", *columns).collect()) == want
    got = typed_files.describe_columns(columns, types, typed_files.column_counts(stored, columns)).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [
        (0, "id", ["bigint", "string"], "string", 6, 6), (1, "whole", ["bigint", "double"], "double", 5, 5),
        (2, "mixed", ["bigint", "double", "string"], "string", 6, 5), (3, "text", ["bigint", "double", "string"], "string", 6, 6),
        (4, "empty", [], "string", 0, 0)]


PAGE = """<h1 class="mp-name hd1">Chain</h1><div class="mp-dish"><h4>{dish}</h4><span class="mp-price">₹{cost}</span></div>"""  # made up for the test


def review_page(**ratings: str) -> str:
    """A made-up review page with one review for each key."""
    entries = ",".join(f'\\"{k}\\":{{\\"userName\\":\\"u\\",\\"ratingV2\\":\\"{r}\\"}}' for k, r in ratings.items())
    return f'<script>x = JSON.parse("{{\\"entities\\":{{\\"REVIEWS\\":{{{entries}}}}}}}")</script>'
