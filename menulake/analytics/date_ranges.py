"""When a review was written, from the date phrases of all its fetches.

``3 weeks ago`` leaves a week of days open, and the next fetch says ``a month ago``.  Each
phrase gives a range of days, counted from the day of its fetch, and the review was written
on a day that lies in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.functions.dates import review_date
from menulake.plans.corrected import plain_date_phrase
from menulake.plans.landing import utc_day


def _rounded_down(day: Column, n: Column, back) -> Column:
    """Days for which ``n`` whole units have passed: after ``n`` + 1 units before ``day``, up to ``n`` units before it."""
    return F.struct(F.date_add(back(day, n + 1), 1).alias("first"), back(day, n).alias("last"))


def phrase_range(tokens: Column, phrase: Column, fetched: Column) -> Column:
    """(first, last) day that a date phrase, split into ``tokens``, can mean on the day ``fetched``; else NULL."""
    unit, ago = F.get(tokens, 1), F.get(tokens, 2) == "ago"
    n = F.when(F.get(tokens, 0).rlike("^[0-9]{1,3}$"), F.get(tokens, 0).try_cast("int"))
    one_day = lambda day: F.struct(day.alias("first"), day.alias("last"))
    months = lambda each: lambda day, k: F.add_months(day, -each * k)
    relative = (
        F.when(unit.isin("second", "seconds", "minute", "minutes", "hour", "hours"), one_day(fetched))
        .when(unit.isin("day", "days"), one_day(F.date_sub(fetched, n)))
        .when(unit.isin("week", "weeks"), _rounded_down(fetched, n, lambda day, k: F.date_sub(day, 7 * k)))
        .when(unit.isin("month", "months"), _rounded_down(fetched, n, months(1)))
        .when(unit.isin("year", "years"), _rounded_down(fetched, n, months(12))))
    written = review_date(phrase)  # a calendar date, which no anchor changes
    return F.when(ago, F.when(n.isNotNull(), relative)).otherwise(F.when(written.isNotNull(), one_day(written)))


def review_date_ranges(entries: DataFrame) -> DataFrame:
    """Per review, the days common to the ranges of all its ``entries`` (url, fetched_at, review_key, timestamp).

    Without a common day the review is contradictory, and both days are NULL, as they are without ranges.
    """
    read = entries.select(F.substring_index("url", "?", 1).alias("review_url"), "review_key", utc_day("fetched_at").alias("_day"),
                          plain_date_phrase("timestamp").alias("_phrase"))
    # Fetches of a day repeat their phrases: each is read once.
    read = read.groupBy("review_url", "review_key", "_day", "_phrase").agg(F.count(F.lit(1)).alias("_n"))
    read = read.withColumn("_range", phrase_range(F.split("_phrase", " "), F.col("_phrase"), F.col("_day")))
    common = read.groupBy("review_url", "review_key").agg(
        F.sum(F.when(F.col("_range").isNotNull(), F.col("_n")).otherwise(0)).alias("n_ranges"),
        F.max("_range.first").alias("_first"), F.min("_range.last").alias("_last"))
    fits = F.col("_first") <= F.col("_last")
    return common.select("review_url", "review_key", "n_ranges", F.when(fits, F.col("_first")).alias("earliest"),
                         F.when(fits, F.col("_last")).alias("latest"), F.coalesce(~fits, F.lit(False)).alias("contradictory"))
