"""Which restaurants share their reviewers: who reviewed this also reviewed that.

A reviewer of n restaurants links n² pairs of them, far more than could be stored or shuffled.  So the
restaurants are dealt into blocks, every block meets every other in a task of its own, and a task keeps
only the best others of each restaurant.  What is shuffled grows with the reviews, not with the pairs.

Within a task, lists of each reviewer's restaurants are counted.  The few most common reviewers, who
would make most of that work, are a bit each instead, and shared bits are added to the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.operators.sequence import with_sequence
from menulake.operators.shipping import ship_with_tasks
from menulake.operators.topk import top_k_per_group

ship_with_tasks(__name__)

BLOCK = 2_000_000  # visits held by a task at once
SLICE = 50_000  # visits compared with them, at least; a large lake has 64 slices or as many as blocks


def _lists(restaurants: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All reviewers in the column ``users``, and where each restaurant's begin and end."""
    users = restaurants["users"].combine_chunks()
    return users.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(users.value_lengths().to_numpy(zero_copy_only=False)))


def closest(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """(at, other, n_shared, similarity): for each restaurant of ``left``, the ``k`` most similar ones of ``right``."""
    found = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if left.num_rows and right.num_rows:
        at, n, bits = (right[c].to_numpy() for c in ("at", "n", "bits"))
        place = {a: i for i, a in enumerate(at.tolist())}
        users, ends = _lists(right)
        by_user = np.argsort(users, kind="stable")
        visited = np.repeat(np.arange(len(at)), np.diff(ends))[by_user]
        mine, bounds = _lists(left)
        first, last = (np.searchsorted(users[by_user], mine, side).tolist() for side in ("left", "right"))
        parts = np.arange(0, len(at), max(1, len(at) // (16 * k)))
        for i, (own, size, own_bits) in enumerate(zip(*(left[c].to_pylist() for c in ("at", "n", "bits")))):
            shared = np.bitwise_count(bits & own_bits).astype(np.int64)
            met = [visited[first[j]:last[j]] for j in range(bounds[i], bounds[i + 1]) if first[j] < last[j]]
            if met:
                shared += np.bincount(np.concatenate(met), minlength=len(at))
            if own in place:
                shared[place[own]] = 0
            similarity = shared / (n + size - shared)
            # At least k restaurants are as similar as the k-th best of the parts' best ones.
            tops = np.maximum.reduceat(similarity, parts)
            least = np.partition(tops, -k)[-k] if len(tops) >= k else 0
            good = np.flatnonzero((similarity >= least) & (shared > 0))
            good = good[np.lexsort((at[good], -shared[good], -similarity[good]))[:k]]
            found.append((np.full(len(good), own), at[good], shared[good], similarity[good]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["at", "other", "n_shared", "similarity"])


def also_reviewed(reviews: DataFrame, k: int = 10, common: int = 8) -> DataFrame:
    """The ``k`` restaurants most similar to each one by reviewers: shared ones over those that either has.

    Rows without a restaurant or reviewer name don't count, and repeated ones count once.  Ties go to the more
    shared reviewers, then to the smaller name.  ``common`` reviewers (at most 62) are compared by bits.
    """
    visits = reviews.select("restaurant_name", "user_name").where(
        "restaurant_name IS NOT NULL AND user_name IS NOT NULL").distinct()
    per_user = visits.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    numbers = with_sequence(per_user, [F.desc("n"), F.col("user_name")], "user").select("user_name", F.col("user").cast("int"))
    bit = F.when(F.col("user") <= common, F.expr("shiftleft(1L, user - 1)")).otherwise(0)
    restaurants = visits.join(numbers.hint("merge"), "user_name").groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(bit).alias("bits"), F.collect_list(F.when(F.col("user") > common, F.col("user"))).alias("users"))
    restaurants = with_sequence(restaurants, [F.col("restaurant_name")], "at")  # numbers in the order of names

    total = restaurants.agg(F.sum("n")).first()[0] or 0
    blocks = total // BLOCK + 1
    slices = max(blocks, min(64, total // SLICE + 1))

    def dealt(own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        columns = [F.col(c).alias(c) for c in ("at", "n", "bits", "users")]  # both sides of the join get columns of their own
        return restaurants.select(*columns, F.pmod("at", F.lit(n_own)).cast("int").alias(own),
                                  F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("slice", "block")

    best = dealt("slice", slices, "block", blocks).cogroup(dealt("block", blocks, "slice", slices)).applyInArrow(
        lambda left, right: closest(left, right, k), "at long, other long, n_shared long, similarity double")
    best = top_k_per_group(best, ["at"], [F.desc("similarity"), F.desc("n_shared"), F.col("other")], k)
    name = restaurants.select("at", "restaurant_name")
    other = name.select(F.col("at").alias("other"), F.col("restaurant_name").alias("other_name"))
    return best.join(name.hint("merge"), "at").join(other.hint("merge"), "other").select(
        "restaurant_name", "rank", "other_name", "n_shared", "similarity")
