"""Words of review texts and the ratings they go with.

Words are maximal runs of Unicode letters after markup is stripped, folded with full
Unicode case folding (``ß`` and ``SS`` give ``ss``).  Java has no case folding, so the
tokeniser is a vectorised pandas UDF; counting and averaging stay native.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menulake.functions.numbers import lenient_float
from menulake.functions.text import strip_tags
from menulake.operators.shipping import ship_with_tasks

ship_with_tasks(__name__)


@F.pandas_udf(T.ArrayType(T.StringType()))
def folded_words(texts: pd.Series) -> pd.Series:
    """Distinct case-folded letter runs of each text."""
    import regex

    letters = regex.compile(r"\p{L}+")

    def one(t):
        if t is None:
            return None
        return sorted({w.casefold() for w in letters.findall(t)})

    return texts.map(one)


def review_term_ratings(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per word in at least ``min_reviews`` rated review rows: rows containing it and their mean rating."""
    rated = reviews.select(strip_tags("reviews").alias("text"), lenient_float("ratings").alias("rating")).where(
        F.col("text").isNotNull() & F.col("rating").isNotNull())
    per_word = rated.select(F.explode(folded_words("text")).alias("word"), F.col("rating").cast("double"))
    agg = per_word.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    return agg.where(F.col("n_reviews") >= min_reviews)
