"""Top-k rows per group without sorting a whole hot group in one task.

Stage one ranks rows within (group, salt) slices, where the salt is a hash of the row
modulo ``buckets``; only each slice's first k rows survive.  Stage two ranks the at most
``k * buckets`` survivors of each group.  The result equals a plain per-group ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank", buckets: int = 16
) -> DataFrame:
    """Keep the first ``k`` rows of each ``group`` in ``order`` and number them 1..k in ``rank_col``.

    ``order`` should be a total order within a group so that ranks are deterministic.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
