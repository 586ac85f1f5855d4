"""Themes of complaints: groups of words that poorly rated reviews use together.

Two words are close when more reviews hold both than chance explains (normalised pointwise mutual
information, from -1 for words that never meet to 1 for words that only occur together).  Spark counts the
words and their pairs.  Only words in a given share of the texts take part, so there are at most
(words in a text / share) of them, however many texts there are; their closeness fits on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.analytics.terms import folded_words
from menulake.functions.numbers import lenient_float
from menulake.functions.text import strip_tags
from menulake.sources.tables import write_and_reload


def poor_reviews(reviews: DataFrame, max_rating: float = 2) -> DataFrame:
    """(id, reviews, words) of reviews rated ``max_rating`` or less that have words."""
    poor = lenient_float("ratings").isNotNull() & (F.trim("ratings").try_cast("double") <= max_rating)
    return reviews.where(poor).select("id", "reviews", folded_words(strip_tags("reviews")).alias("words")).where(F.size("words") > 0)


def closeness(alone: np.ndarray, together: np.ndarray) -> np.ndarray:
    """Normalised pointwise mutual information, from the shares of texts with each word and with each pair."""
    with np.errstate(divide="ignore", invalid="ignore"):
        close = np.log(together / np.outer(alone, alone)) / -np.log(together)
    return np.where(together <= 0, -1.0, np.where(together >= 1, 0.0, close))


def group_words(close: np.ndarray, groups: int, size: int) -> list[list[int]]:
    """Disjoint groups of ``size`` words, the closest first; fewer if words run out.

    A group grows from each free word by the word closest to its members, and the closest of these groups is
    taken.  Words of a group are in the order of their closeness to the others.
    """
    close = close.copy()
    np.fill_diagonal(close, 0)
    free, found = np.arange(len(close)), []
    while len(found) < groups and len(free) >= size:
        among = close[np.ix_(free, free)]
        seeds = np.arange(len(free))
        members, to_members, within = [seeds], among.copy(), np.zeros(len(free))
        taken = np.eye(len(free), dtype=bool)
        for _ in range(size - 1):
            word = np.where(taken, -np.inf, to_members).argmax(axis=1)
            within += to_members[seeds, word]
            to_members += among[word]
            taken[seeds, word] = True
            members.append(word)
        best = within.argmax()
        group = np.array([m[best] for m in members])
        found.append([int(free[w]) for w in group[np.argsort(-to_members[best, group], kind="stable")]])
        free = np.delete(free, group)
    return found


def main_theme(words: Column, themes: dict[int, list[str]]) -> Column:
    """The theme with most of its words in ``words``, the first of equals; NULL if there are none."""
    held = [F.struct(F.size(F.array_intersect(words, F.array(*map(F.lit, group)))).alias("n"), F.lit(-theme).alias("theme"))
            for theme, group in themes.items()]
    best = F.array_max(F.array(*held))
    return F.when(best["n"] > 0, -best["theme"])


def learn_themes(reviews: DataFrame, folder: str, themes: int = 5, size: int = 10, min_share: float = 0.01) -> DataFrame:
    """(theme, rank, word, n_texts) learnt from the different texts of poorly rated reviews.

    Writes the themes to ``folder``/model and the main theme of each poorly rated review (id, theme) to
    ``folder``/review_themes.  Tables with fewer than ``themes`` * ``size`` frequent words give fewer themes.
    """
    spark = reviews.sparkSession
    rows = write_and_reload(poor_reviews(reviews), f"{folder}/poor_reviews")
    texts = rows.dropDuplicates(["reviews"]).select("words")
    n = rows.select("reviews").distinct().count()
    frequent = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_share * n).orderBy("word").collect()
    place = {r["word"]: i for i, r in enumerate(frequent)}
    together = np.zeros((len(place), len(place)))
    if place:
        kept = texts.select(F.array_intersect("words", F.array(*map(F.lit, place))).alias("words"))
        firsts = kept.select("words", F.posexplode("words").alias("i", "a"))
        pairs = firsts.select("a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("b")).groupBy("a", "b").count()
        for a, b, count in pairs.toPandas().itertuples(index=False):
            together[place[a], place[b]] = together[place[b], place[a]] = count / n
    groups = group_words(closeness(np.array([r["n"] / n for r in frequent]), together), themes, size)
    model = [(t, rank, frequent[w]["word"], frequent[w]["n"]) for t, group in enumerate(groups, 1) for rank, w in enumerate(group, 1)]
    found = {t: [m[2] for m in model if m[0] == t] for t in range(1, len(groups) + 1)}
    theme = main_theme(F.col("words"), found) if found else F.lit(None).cast("int")
    rows.select("id", theme.alias("theme")).write.mode("overwrite").parquet(f"{folder}/review_themes")
    return write_and_reload(spark.createDataFrame(model, "theme int, rank int, word string, n_texts long"), f"{folder}/model")
