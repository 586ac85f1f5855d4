"""Restaurants with shared reviewers against a plain comparison of all pairs; complaint themes against their definition."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from menulake.analytics.also_reviewed import also_reviewed
from menulake.ml import complaint_themes as themes
from menulake.sources.tables import read_table


def plain_also_reviewed(rows, k):
    users = defaultdict(set)
    for restaurant, user in rows:
        if restaurant is not None and user is not None:
            users[restaurant].add(user)
    out = set()
    for r, mine in users.items():
        others = [(-len(mine & u) / len(mine | u), -len(mine & u), o) for o, u in users.items() if o != r and mine & u]
        out |= {(r, rank, o, -n, -s) for rank, (s, n, o) in enumerate(sorted(others)[:k], 1)}
    return out


@pytest.mark.parametrize("common", [1, 3, 8])
def test_also_reviewed_equals_all_pairs(spark, common):
    rng = random.Random(common)
    # Low user numbers are common, so many restaurants share nothing but them; small sets give many ties.
    rows = [(f"r{rng.randrange(120)}é", f"u{int(rng.paretovariate(0.6))}") for _ in range(700)]
    rows += rows[:50] + [(None, "u1"), ("r1é", None), ("", "u1"), ("alone", "nobody else")]
    got = [tuple(r) for r in also_reviewed(spark.createDataFrame(rows, "restaurant_name string, user_name string"), 4, common).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_also_reviewed(rows, 4)


def test_also_reviewed_on_the_sample_lake(spark, data_root):
    reviews = read_table(spark, os.path.join(data_root, "sf0.01"), "reviews")
    rows = [tuple(r) for r in reviews.select("restaurant_name", "user_name").collect()]
    assert {tuple(r) for r in also_reviewed(reviews).collect()} == plain_also_reviewed(rows, 10)
    assert also_reviewed(reviews.limit(0)).count() == 0


def test_complaint_themes_belong_together(spark, data_root, tmp_path):
    reviews = read_table(spark, os.path.join(data_root, "sf0.01"), "reviews")
    got = themes.learn_themes(reviews, str(tmp_path)).collect()
    words = [r.word for r in got]
    assert sorted((r.theme, r.rank) for r in got) == [(t, r) for t in range(1, 6) for r in range(1, 11)] and len(set(words)) == 50
    texts = [set(r.words) for r in themes.poor_reviews(reviews).dropDuplicates(["reviews"]).collect()]
    count = Counter(w for t in texts for w in t)
    assert all(r.n_texts == count[r.word] >= 0.01 * len(texts) for r in got)

    def mean_closeness(pairs):
        both = [sum(a in t and b in t for t in texts) / len(texts) for a, b in pairs]
        values = [-1 if x == 0 else 0 if x == 1 else np.log(x * len(texts) ** 2 / count[a] / count[b]) / -np.log(x)
                  for x, (a, b) in zip(both, pairs, strict=True)]
        return np.mean(values)

    within = [p for t in range(1, 6) for p in combinations([r.word for r in got if r.theme == t], 2)]
    frequent = sorted(count, key=lambda w: (-count[w], w))[:50]
    assert mean_closeness(within) > mean_closeness(list(combinations(frequent, 2))) + 0.15
    main = spark.read.parquet(f"{tmp_path}/review_themes")
    assert main.count() == themes.poor_reviews(reviews).count() and main.where(F.col("theme").between(1, 5)).count() > 0.5 * main.count()


def test_themes_of_few_words(spark, tmp_path):
    # Made-up reviews: two pairs of words that always go together.
    rows = [(1, "Cold <b>soup</b>", "1"), (2, "soup COLD", " 2 "), (3, "late rider", "1.5"), (4, "rider late", "0"), (5, "fine", "2.5"),
            (6, "12", "1"), (7, None, "1"), (8, "bad", "none"), (8, "late rider", "1")]
    reviews = spark.createDataFrame(rows, "id long, reviews string, ratings string")
    got = {(r.theme, r.word, r.n_texts) for r in themes.learn_themes(reviews, str(tmp_path), themes=3, size=2).collect()}
    assert {frozenset(w for t, w, _ in got if t == theme) for theme in (1, 2)} == {frozenset({"cold", "soup"}), frozenset({"late", "rider"})}
    assert {n for *_, n in got} == {2} and len(got) == 4
    theme = {w: t for t, w, _ in got}
    main = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/review_themes").collect()))
    assert main == [(1, theme["cold"]), (2, theme["cold"]), (3, theme["late"]), (4, theme["late"]), (8, theme["late"])]
    assert themes.learn_themes(reviews.limit(0), str(tmp_path / "none")).count() == 0
