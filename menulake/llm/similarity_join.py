"""Exact Jaccard join of documents on word shingles, searched in R-trees of count vectors.

A document is its set of shingles; equal sets are collapsed first.  The shingles of a set are hashed into
``GROUPS`` groups, and the numbers of shingles per group make it a point.  Two sets share at most the
sum of the smaller counts, group by group, and the boxes of an R-tree bound that sum for all points
inside them, so most pairs are ruled out a box at a time.  Pairs that survive are compared in full,
unless both sets are known to be connected already.

Boxes of unrelated texts overlap too much to spread one tree over many tasks.  Documents are therefore first
brought together by parts of their sets: a set is cut by hash into a few more parts than the
most shingles in which a similar set may differ, so similar sets have a whole part in common.  Sets connected by
such parts form a family, and each family gets its tree.  A family of more than ``FAMILY_SHINGLES`` is
dealt out to pages, which are searched one by one, then with the first page, and then in those pairs that still
hold different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.llm.near_duplicates import shingle_set
from menulake.operators.components import connected_components
from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

ship_with_tasks(__name__)

GROUPS, LEAF, FAMILY_SHINGLES = 128, 16, 2_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * ODD
    return h ^ (h >> np.uint64(30))


@cache
def cuts(size: int, percent: int) -> list[tuple[int, int]]:
    """(parts, spare) of the one or two ways to cut a set of ``size`` shingles.

    Sizes fall into classes, such that similar sets are in one class or in neighbouring ones; a set is cut by the
    rule of its own class and by that of the class below.  ``spare`` parts may be empty in one of two similar sets, and
    they still share another part.
    """
    rules, first = [], 1
    while first <= size:
        after = first * 100 // percent + 1
        differ = (after - 1) * (100 - percent) // percent  # at most, for a set of this class and a larger one
        spare = 1 + differ // 64
        rules.append((differ + 1 + spare if differ else 0, spare))
        first = after
    return [rule for rule in rules[-2:] if rule[0]]


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of a set, one of which every similar but different set has too; ``hashes`` sorted."""
    found = [np.zeros(0, np.uint64)]
    for parts, spare in cuts(len(hashes), percent):
        part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums, names = np.add.reduceat(_mixed(hashes), starts), part[starts]
        if parts - len(starts) > spare:  # empty parts count as well
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
            sums, names = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([names, empty])
        found.append(_mixed(sums + _mixed(names + np.uint64(parts) * ODD)))
    return np.concatenate(found)


def _points(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, parts): size, identity and part keys of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                docs, rows = whole.slice(at, 1000), []
                for text in docs.column(1):
                    hashes = shingle_set(text.as_py(), words)
                    a, b = np.frombuffer(xxhash.xxh3_128_digest(hashes.tobytes()), np.int64)
                    rows.append((len(hashes), a, b, part_keys(hashes, percent).view(np.int64) if len(hashes) else None))
                n, a, b, parts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "parts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, parts array<long>")


class CountTree:
    """R-tree over the group counts of some sets; every node has a box and a slice of ``order``."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.array([np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
        self.order = np.arange(len(sets))
        self.nodes: list[tuple] = []
        self._grow(0, len(sets))

    def _grow(self, start: int, stop: int) -> int:
        inside = self.order[start:stop]
        counts, sizes = self.counts[inside], self.sizes[inside]
        low, high = counts.min(0), counts.max(0)
        at = len(self.nodes)
        self.nodes.append(())
        children = None
        if stop - start > LEAF:
            widest = (high - low).argmax()
            self.order[start:stop] = inside[np.argsort(counts[:, widest], kind="stable")]
            middle = (start + stop) // 2
            children = self._grow(start, middle), self._grow(middle, stop)
        self.nodes[at] = start, stop, high, sizes.min(), sizes.max(), children
        return at


def join_sets(sets: list[np.ndarray], percent: int, label: np.ndarray, page: np.ndarray | None = None) -> np.ndarray:
    """Merge the labels of all sets that are similar, directly or over others; with pages, compare only across them."""
    tree = CountTree(sets)
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        (start_a, stop_a, high_a, least_a, most_a, kids_a), (start_b, stop_b, high_b, least_b, most_b, kids_b) = tree.nodes[a], tree.nodes[b]
        if most_a * 100 < least_b * percent or most_b * 100 < least_a * percent:
            continue
        if a != b and np.minimum(high_a, high_b).sum() * (100 + percent) < (least_a + least_b) * percent:
            continue
        in_a, in_b = tree.order[start_a:stop_a], tree.order[start_b:stop_b]
        first = label[in_a[0]]
        if (label[in_a] == first).all() and (label[in_b] == first).all():
            continue
        if kids_a or kids_b:
            if a == b:  # the nearest first: once they are connected, most other pairs need no look
                todo += [kids_a, (kids_a[0], kids_a[0]), (kids_a[1], kids_a[1])]
            elif not kids_b or kids_a and stop_a - start_a >= stop_b - start_b:
                todo += [(k, b) for k in kids_a]
            else:
                todo += [(a, k) for k in kids_b]
            continue
        shared = np.minimum(tree.counts[in_a][:, None], tree.counts[in_b][None]).sum(2)
        room = shared * (100 + percent) - (tree.sizes[in_a][:, None] + tree.sizes[in_b][None]) * percent
        for k in np.argsort(-room, axis=None, kind="stable"):
            i, j = np.unravel_index(k, room.shape)
            if room[i, j] < 0:
                break
            x, y = in_a[i], in_b[j]
            if label[x] == label[y] or page is not None and page[x] == page[y]:
                continue
            common = len(sets[x]) + len(sets[y]) - len(np.union1d(sets[x], sets[y]))
            if common * (100 + percent) >= (len(sets[x]) + len(sets[y])) * percent:
                label[label == label[y]] = label[x]
    return label


def _search(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, key): members of each (family, page_a, page_b) task with the smallest doc_id that they are connected with there."""
    def run(rows: pa.Table) -> pa.Table:
        sets = [shingle_set(t.as_py(), words) for t in rows["text"]]
        ids, known, page = (rows[c].to_numpy() for c in ("doc_id", "component", "page"))
        _, label = np.unique(known, return_inverse=True)
        label = join_sets(sets, percent, label, page if rows["page_a"][0] != rows["page_b"][0] else None)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        return pa.table({"node": ids, "key": least[label]})

    return members.groupBy("family", "page_a", "page_b").applyInArrow(run, "node long, key long")


def _pages_of_families(members: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """(node, component) of ``members`` (doc_id, text, family, page, pages), searched page by page and across pages."""
    alone = members.select("*", F.col("page").alias("page_a"), F.col("page").alias("page_b"), F.col("doc_id").alias("component"))
    links = write_and_reload(_search(alone, words, percent), f"{folder}/links_0")
    if members.where("pages > 1").isEmpty():
        return links.withColumnRenamed("key", "component")
    for step, other in enumerate(("page_a = 0 AND page_b > 0", "page_a > 0 AND page_a < page_b"), 1):
        components = connected_components(links.select("node"), links)
        paged = members.where("pages > 1").join(components.withColumnRenamed("node", "doc_id"), "doc_id")
        held = paged.groupBy("family", "page", "pages").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        pair = lambda side: held.select("family", *[F.col(c).alias(f"{c}_{side}") for c in ("low", "high")], F.col("page").alias(f"page_{side}"))
        pairs = pair("a").join(pair("b"), "family").where(other).where(
            F.least("low_a", "low_b") < F.greatest("high_a", "high_b")).select("family", "page_a", "page_b")
        both = paged.join(pairs, "family").where("page = page_a OR page = page_b")
        links = links.unionByName(write_and_reload(_search(both, words, percent), f"{folder}/links_{step}"))
    return connected_components(links.select("node"), links)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, family_shingles: int = FAMILY_SHINGLES,
                      most_broadcast: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked when 100 times the shingles they share is at least ``percent`` times all that either has;
    ``component_id`` is the smallest doc_id reachable over links.  A text shorter than ``words`` words is one shingle; one
    without words (or NULL) has none and is linked with nothing.  Rows of one doc_id count as connected, repeated
    rows stay, an empty table gives no rows, and other columns are not read.
    Up to ``most_broadcast`` ids are broadcast to find the texts to compare.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similarity_join")
    points = write_and_reload(_points(docs, words, percent), f"{folder}/points")
    classes = points.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    classes = write_and_reload(classes, f"{folder}/classes")
    firsts = points.join(classes.select("set_a", "set_b", F.col("first").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
    parts = write_and_reload(firsts.select("doc_id", "n_shingles", F.explode("parts").alias("part")), f"{folder}/parts")
    shared = parts.groupBy("part").agg(F.min("doc_id").alias("key"), F.max("doc_id").alias("last")).where("key < last")
    edges = parts.join(shared, "part").select(F.col("doc_id").alias("node"), "key", "n_shingles").distinct()
    edges = write_and_reload(edges, f"{folder}/edges")
    families = connected_components(edges.select("node"), edges).withColumnRenamed("component", "family")
    families = families.join(edges.groupBy("node").agg(F.max("n_shingles").alias("n")), "node")
    pages = families.groupBy("family").agg(F.ceil(F.sum("n") / family_shingles).alias("pages"))
    placed = families.join(pages, "family").select(
        F.col("node").alias("doc_id"), "family", "pages", F.pmod(F.xxhash64("node"), "pages").alias("page"))
    placed = write_and_reload(placed, f"{folder}/families")
    small = F.broadcast(placed) if placed.count() <= most_broadcast else placed
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small, "doc_id")
    members = write_and_reload(texts.dropDuplicates(["doc_id", "text"]), f"{folder}/members")
    found = _pages_of_families(members, words, percent, folder).select(F.col("node").alias("first"), "component").distinct()
    named = classes.join(found, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    return points.join(named, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, lake, "documents"), words=3, percent=90)
