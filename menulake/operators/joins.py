"""Joins that stay fast when one key holds a large share of the rows, or one side is small.

``skew_safe_join`` finds the heavy keys of the large side with one aggregation (partial
counts are combined map-side), spreads each hot key's rows over ``buckets`` salt values and
copies the matching rows of the other side to every salt.  A key is hot when it holds at
least ``min_share`` of all rows, so there can be at most 1 / ``min_share`` of them and only
these reach the driver.  Keys that are not hot join as usual.

``join_checked_small`` broadcasts the small side only after measuring its bytes, and falls
back to a shuffled join beyond ``max_bytes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Values of ``key`` that occur in at least ``min_share`` of the rows with a key."""
    keyed = df.select(key).where(F.col(key).isNotNull())
    least = keyed.count() * min_share
    return [r[0] for r in keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).collect()]


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    buckets: int = 32,
    min_share: float = 0.01,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on one key, salting the hot keys of ``big``.

    ``how`` is ``inner`` or ``left`` (every ``big`` row kept).  The salt of a ``big`` row
    is a hash of its whole content, so a retried task reproduces it; keep an id among its
    columns where rows repeat.  The result has the columns of both sides; key columns keep
    their own names.
    """
    hot = hot_keys(big, big_key, min_share) if buckets > 1 else []
    if not hot:
        return big.join(small, big[big_key] == small[small_key], how)
    is_hot_big = F.col(big_key).isin(hot)
    # Were the salt nullable, Spark would filter on it below the join and work out every column of ``big`` again there.
    salt = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets)), F.lit(0))
    salted_big = big.withColumn(SALT, F.when(is_hot_big, salt).otherwise(F.lit(0)))
    is_hot_small = F.col(small_key).isin(hot)
    salted_small = small.withColumn(
        SALT, F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .otherwise(F.array(F.lit(0)))))
    salted_small = salted_small.withColumnRenamed(SALT, "_salt_small")
    cond = (salted_big[big_key] == salted_small[small_key]) & (
        salted_big[SALT] == salted_small["_salt_small"])
    return salted_big.join(salted_small, cond, how).drop(SALT, "_salt_small")


def join_checked_small(
    big: DataFrame, small: DataFrame, on: Column | str | list, how: str = "left", max_bytes: int = 64 << 20
) -> DataFrame:
    """Join, broadcasting ``small`` only when its rows, as text, take at most ``max_bytes``."""
    size = small.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= max_bytes else small, on, how)
