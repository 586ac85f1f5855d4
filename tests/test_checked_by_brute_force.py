"""Jobs without reference SQL, checked against exact answers computed in plain Python."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from menulake.analytics.ratings import linked_ratings
from menulake.jobs import analytics
from menulake.plans import listings as L


def raw(spark, data_root, lake, table):
    return spark.read.parquet(os.path.join(data_root, lake, f"{table}.parquet"))


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_bound(spark, data_root, lake):
    rows = raw(spark, data_root, lake, "reviews").select("restaurant_name", "user_name").collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        counts[r[0]] += 1
        if r[1] is not None:
            exact[r[0]].add(r[1])
    got = analytics.approx_distinct_reviewers(spark, os.path.join(data_root, lake)).collect()
    assert {r["restaurant_name"] for r in got} == set(counts)
    for r in got:
        true = len(exact[r["restaurant_name"]])
        assert r["n_reviews"] == counts[r["restaurant_name"]]
        assert abs(r["est_reviewers"] - true) <= 0.05 * true + 2


def test_heavy_hitters_within_bound(spark, data_root):
    names = [r[0] for r in raw(spark, data_root, "odd", "reviews").select("restaurant_name").collect()]
    n = len(names)
    counts = Counter(x for x in names if x is not None)
    got = {r[0]: r[1] for r in analytics.approx_top_reviewed_restaurants(
        spark, os.path.join(data_root, "odd")).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def _norm(s):
    return re.sub(r"\s+", " ", s.lower().replace("percent", "").replace("%", "")).strip()


def test_name_spelling_mismatches_match_python(spark, data_root):
    lake = os.path.join(data_root, "odd")
    names = {r[0] for r in raw(spark, data_root, "odd", "restaurant_info").select("name").collect() if r[0] is not None}
    sources = {
        "menu": {r[0] for r in raw(spark, data_root, "odd", "food_items").select("name").collect() if r[0] is not None},
        "review": {r[0] for r in raw(spark, data_root, "odd", "reviews").select("restaurant_name").collect()
                   if r[0] is not None},
    }
    want = {}
    for n in names:
        for src, others in sources.items():
            if n in others:
                continue
            alike = sorted(o for o in others if _norm(o) == _norm(n))
            if alike:
                want[(n, src)] = alike
    got = {(r[0], r[1]): list(r[2]) for r in analytics.name_spelling_mismatches(spark, lake).collect()}
    assert got == want


def test_pseudonym_collisions_match_python(spark, data_root):
    names = spark.createDataFrame([("Asha",), ("Guest",), (None,), ("guest ",)], "user_name string")
    from menulake.analytics.quality import pseudonym_collisions

    hashed = names.select("user_name", F.hash("user_name").alias("h")).collect()
    groups = defaultdict(list)
    for r in hashed:
        groups[r["h"]].append(r["user_name"])
    want = {h: len(v) for h, v in groups.items() if len(v) > 1}
    got = {r[0]: r[1] for r in pseudonym_collisions(names).collect()}
    assert got == want
    lake_names = raw(spark, data_root, "sf0.01", "reviews").select("user_name").distinct()
    assert pseudonym_collisions(lake_names).where(F.col("n_names") < 2).count() == 0


def test_review_terms_match_python(spark, data_root):
    rows = raw(spark, data_root, "sf0.01", "reviews").select("reviews", "ratings").collect()
    letters = regex.compile(r"\p{L}+")
    num = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
    stats = defaultdict(lambda: [0, 0.0])
    for text, rating in rows:
        if text is None or rating is None or not num.fullmatch(rating.strip(" ")):
            continue
        value = float(__import__("numpy").float32(float(rating.strip(" "))))
        for w in {w.casefold() for w in letters.findall(re.sub(r"<[^>]*>", "", text))}:
            stats[w][0] += 1
            stats[w][1] += value
    want = {w: (n, s / n) for w, (n, s) in stats.items() if n >= 20}
    got = {r[0]: (r[1], r[2]) for r in analytics.review_term_ratings(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(got) == set(want)
    for w, (n, avg) in want.items():
        assert got[w][0] == n and abs(got[w][1] - avg) < 1e-9
