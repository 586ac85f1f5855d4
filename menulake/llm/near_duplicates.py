"""Group near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

A document is its set of word shingles.  Equal sets are collapsed first, so that thousands of
copies cost as much as one.  Each remaining set is hashed once: its hashes fall into 128 bins,
each bin keeps its smallest, and an empty bin borrows from the first filled one in an order
of its own (optimal densification).  Sets that agree in all four bins of any of 32 bands share
a bucket; at similarity 0.8 the chance to share none is below 10^-7.

A bucket of few sets yields all its pairs.  A larger one yields a star: its members are linked
to ``CENTRES`` of them, the most typical member of each of as many random parts, so pairs grow
with the number of members and not with its square.  The parts are drawn anew in every bucket,
so a set of a large group meets many centres over its buckets.  Candidates that the bins show to be far apart are dropped; the
rest are confirmed on their full sets, except where both sides already are in one group.

Two similar sets may meet only in large buckets, with neither near a centre, when many texts share
one long passage.  Members of large buckets are therefore also joined on their rarest shingles.
With the shingles of all sets in one order, the first that two sets share has all other shared ones
behind it, so similar sets share one near the start of both.  This misses no pair, whatever the order;
rare shingles first keep the pairs few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.components import connected_components
from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

ship_with_tasks(__name__)

BINS, BAND_BINS, SMALL_BUCKET, CENTRES = 128, 4, 8, 2
MARGIN = 0.15  # more than four standard deviations of a similarity estimated from the bins
SET_BITS = np.uint64(64 - (BINS - 1).bit_length())
_random = np.random.default_rng(7)
DONORS = np.argsort(_random.random((BINS, BINS)), axis=1).argsort(axis=1)  # rank of each donor bin for each bin
FACTORS = _random.integers(1, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * FACTORS[-1]
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles; a shorter text is one shingle."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return np.zeros(0, np.uint64)
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64)
    width = min(words, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = total + _mixed(h[i:len(h) - width + 1 + i] * FACTORS[i])
    return np.unique(_mixed(total))


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, with empty bins filled from others; ``hashes`` sorted and not empty."""
    starts = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << SET_BITS)
    least = hashes[np.minimum(starts, len(hashes) - 1)]
    filled = (least >> SET_BITS) == np.arange(BINS)
    if not filled.all():
        donors = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        least[empty] = least[donors[DONORS[np.ix_(empty, donors)].argmin(axis=1)]]
    return least


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, bins): identity, band keys and one byte of each bin of the sets."""
    band_factors = np.arange(1, BINS // BAND_BINS + 1, dtype=np.uint64) * FACTORS[10]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                part = whole.slice(at, 1000)
                rows = []
                for text in part.column(1):
                    hashes = shingle_set(text.as_py(), words)
                    if not len(hashes):
                        rows.append((0, None, None, None, None))
                        continue
                    least = bin_minima(hashes)
                    bands = _mixed((least.reshape(-1, BAND_BINS) * FACTORS[:BAND_BINS]).sum(1) ^ band_factors)
                    name = np.frombuffer(xxhash.xxh3_128_digest(hashes.tobytes()), np.int64)
                    rows.append((len(hashes), name[0], name[1], bands.view(np.int64), (_mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes()))
                n, a, b, bands, bins = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(bins, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bins"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bins binary")


def _candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a < b) from the buckets, all of small ones and stars of large ones; and the members of large ones."""
    spark = sets.sparkSession
    placed = sets.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = write_and_reload(placed.join(sizes, "bucket"), run_folder(spark, "shared_buckets"))
    few = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_set("doc_id").alias("ids"))
    few = few.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b"))
    many = shared.where(F.col("n") > SMALL_BUCKET)
    typical = many.groupBy("doc_id").agg(F.sum("n").alias("company"))  # sets near many others share the most buckets
    draw = F.pmod(F.xxhash64("doc_id", "bucket"), F.lit(CENTRES))  # another draw in each bucket
    best = [F.max(F.when(draw == i, F.struct("company", "doc_id")))["doc_id"] for i in range(CENTRES)]
    centres = many.join(typical, "doc_id").groupBy("bucket").agg(F.array(*best).alias("centres"))
    star = many.join(centres, "bucket").select(F.col("doc_id").alias("a"), F.explode("centres").alias("b"))
    pairs = few.unionByName(star).where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), many.select("doc_id").distinct()


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b, likeness): pairs whose set sizes allow ``similarity`` and whose bins suggest it."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bins").alias(f"bins_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (similarity - 1e-9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(i).to_pylist()), np.uint8).reshape(-1, BINS) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array((x == y).mean(1))], names=["a", "b", "likeness"])

    compared = both.select("a", "b", "bins_a", "bins_b").mapInArrow(run, "a long, b long, likeness double")
    return compared.where(F.col("likeness") >= similarity - MARGIN)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part, good = whole.slice(at, 500), []
                for x, y in zip(part.column(2), part.column(3), strict=True):
                    x, y = shingle_set(x.as_py(), words), shingle_set(y.as_py(), words)
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    good.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays(part.columns[:2], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _rarity(texts: DataFrame, words: int, bits: int) -> np.ndarray:
    """How many sets hold shingles that begin with the same ``bits`` bits, on a logarithmic scale; 0 for one set or none."""
    part = 1 << min(bits, 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << bits, np.uint32)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                found = [shingle_set(t.as_py(), words) >> np.uint64(64 - bits) for t in whole.column(0).slice(at, 1000)]
                slots, n = np.unique(np.concatenate(found), return_counts=True)
                held[slots] += n.astype(np.uint32)
        for i, counts in enumerate(held.reshape(-1, part)):
            if counts.any():
                yield pa.RecordBatch.from_pylist([{"part": i, "counts": counts.tobytes()}], pa.schema([("part", pa.int32()), ("counts", pa.binary())]))

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.int64) for c in rows["counts"])
        scale = np.where(total > 1, np.minimum(1 + 8 * np.log2(np.maximum(total, 1)), 255), 0).astype(np.uint8)
        return pa.table({"part": rows["part"][:1], "counts": pa.array([scale.tobytes()], pa.binary())})

    rarity = np.zeros((1 << bits) // part * part, np.uint8).reshape(-1, part)
    counted = texts.select("text").mapInArrow(count, "part int, counts binary")
    for row in counted.groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        rarity[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return rarity.ravel()


def _rare_shingles(texts: DataFrame, words: int, percent: int, bits: int) -> DataFrame:
    """(shingle, doc_id, n, place): of each set the rarest shingles, one of which every similar set shares."""
    rarity = _rarity(texts, words, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for doc, text in zip(whole.column(0), whole.column(1), strict=True):
                hashes = shingle_set(text.as_py(), words)
                held = rarity[hashes >> np.uint64(64 - bits)]
                first = np.argsort(held, kind="stable")[:len(hashes) - -(-percent * len(hashes) // 100) + 1]
                place = np.flatnonzero(held[first])  # what no other set holds keeps its place but joins nothing
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first[place]].view(np.int64)), pa.array(np.full(len(place), doc.as_py())),
                     pa.array(np.full(len(place), len(hashes))), pa.array(place)], names=["shingle", "doc_id", "n", "place"])

    return texts.select("doc_id", "text").mapInArrow(run, "shingle long, doc_id long, n long, place long")


def _crowded_pairs(texts: DataFrame, groups: DataFrame, words: int, percent: int, shingles: int) -> DataFrame:
    """Every pair (a, b) of ``texts`` in different groups whose sets can reach the similarity."""
    bits = min(24, max(12, (4 * shingles).bit_length()))
    rare = _rare_shingles(texts, words, percent, bits).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rare = rare.withColumn("component", F.coalesce("component", "doc_id"))
    rare = write_and_reload(rare, run_folder(texts.sparkSession, "rare_shingles"))
    apart = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = write_and_reload(rare.join(apart.select("shingle"), "shingle", "left_semi"), run_folder(texts.sparkSession, "shared_shingles"))
    side = lambda s: rare.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "place", "component")])
    smaller = side("a").where(F.col("place_a") * (100 + percent) <= F.col("n_a") * (100 - percent))  # its partner is no smaller
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))  # at most, when this is the first
    fits = (F.struct("n_a", "doc_id_a") < F.struct("n_b", "doc_id_b")) & (F.col("component_a") != F.col("component_b")) & (
        shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    both = smaller.join(side("b").withColumnRenamed("shingle", "_shingle"), (F.col("shingle") == F.col("_shingle")) & fits)
    return both.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _groups(links: DataFrame) -> DataFrame:
    """(node, component) of all linked sets."""
    ends = links.select(F.col("a").alias("node"), F.col("a").alias("key")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("key")))
    return connected_components(ends.select("node"), ends)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, most_broadcast: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent``/100; ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    that document.  A text without words (or NULL) has no shingles and stays alone.  Other columns of
    ``docs`` are not read.  Ids of candidates are broadcast while there are at most ``most_broadcast``.
    """
    spark, similarity = docs.sparkSession, percent / 100
    written = lambda df, name: write_and_reload(df, run_folder(spark, name))
    signed = written(_signatures(docs, words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    classes = written(classes, "equal_sets")
    sets = written(signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "bands", "bins"), "distinct_sets")
    candidates, crowded = _candidates(sets)
    pairs = written(_likely(candidates, sets, similarity), "likely_pairs")
    crowded = written(sets.select("doc_id", "n_shingles").join(crowded, "doc_id", "left_semi"), "crowded_sets")
    n_crowded, shingles = crowded.agg(F.count(F.lit(1)), F.sum("n_shingles")).first()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowded.select("doc_id")).distinct()
    ids = F.broadcast(ids) if pairs.count() + n_crowded <= most_broadcast else ids
    texts = written(docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi"), "candidate_texts")
    nearest = pairs.groupBy(F.col("b").alias("_b")).agg(F.max(F.struct("likeness", "a"))["a"].alias("_a"))
    links = written(_confirmed(nearest.select(F.col("_a").alias("a"), F.col("_b").alias("b")), texts, words, percent), "links")
    groups = _groups(links)
    of = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"in_{s}"))
    apart = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(~F.col("in_a").eqNullSafe(F.col("in_b")) | F.col("in_a").isNull())
    tried = nearest.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    more = written(_confirmed(apart.join(tried, ["a", "b"], "left_anti"), texts, words, percent), "more_links")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = _groups(links)
    if n_crowded:
        members = texts.join(crowded, "doc_id", "left_semi")
        rest = written(_confirmed(_crowded_pairs(members, groups, words, percent, shingles), texts, words, percent), "crowded_links")
        if not rest.isEmpty():
            groups = _groups(links.unionByName(rest))
    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, most_broadcast: int = 1_000_000) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat both doc_id and text count as one document.
    """
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    groups = near_duplicate_groups(docs, words, percent, most_broadcast)
    gone = write_and_reload(groups.where("not kept").select("doc_id"), run_folder(docs.sparkSession, "dropped_copies"))
    return docs.join(F.broadcast(gone) if gone.count() <= most_broadcast else gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Near-duplicate groups of all documents by their four-word shingles, one document of each kept."""
    return near_duplicate_groups(read_table(spark, lake, "documents"), words=4)
