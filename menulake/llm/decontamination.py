"""Find benchmark items in training documents, so that a model is not tested on what it has read.

Items and documents are compared by SimHash fingerprints of word windows whose size follows
the item's length.  Documents are fingerprinted on a grid of half a window, items at every
offset, and a passage as long as the item always covers a whole grid window: one edit in 45
words, the most that the similarity allows, still leaves a clean one.  Fingerprints of 64 bits
are looked up by four blocks of 16.  Two that differ in at most three bits agree in a whole
block, so no fingerprint within that radius is missed.

Each candidate is then aligned and checked exactly: the weighted Jaccard similarity of the
five-word shingles of the item and of the document's window of the same length.  A shingle
weighs less the more items share it.  Words are compared in lower case without punctuation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table

ship_with_tasks(__name__)

SIZES = (16, 8, 4, 2, 1)
RADIUS, BLOCKS = 3, 4
SHINGLE = 5
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in lower case and without ASCII punctuation."""
    words = (text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def fingerprints(words: np.ndarray, size: int, step: int) -> np.ndarray:
    """SimHash of the windows of ``size`` words that begin at every ``step``-th word; ``step`` divides ``size``."""
    groups = len(words) // step
    if groups * step < size:
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(words[:groups * step].view(np.uint8).reshape(-1, 8), axis=1)
    part = bits.reshape(groups, step, 64).sum(1, dtype=np.uint8)
    windows = groups - size // step + 1
    total = sum(part[i:i + windows] for i in range(size // step))
    return np.packbits(total > size // 2, axis=1).view(np.uint64).ravel()


def window_size(length: int) -> int:
    """The largest window that fits every passage similar enough to an item of ``length`` words, wherever it begins."""
    shingles = max(1, length - SHINGLE + 1)
    edits = shingles // 45
    clean = (length - max(edits, shingles // 9)) // (edits + 1)
    return next(s for s in SIZES if s + max(1, s // 2) - 1 <= max(1, clean))


def _shingles(words: np.ndarray) -> Counter:
    size = min(SHINGLE, len(words))
    w = words.tolist()
    return Counter(tuple(w[i:i + size]) for i in range(len(w) - size + 1))


class BenchmarkIndex:
    """Fingerprints of benchmark items by window size and block, and their weighted shingles."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = [(i, w) for i, w in ((i, word_hashes(t)) for i, t in items) if len(w)]
        self.shingles = [_shingles(w) for _, w in self.items]
        shared = Counter(s for c in self.shingles for s in c)
        self.weight = {s: float(np.log1p(len(self.items) / n)) for s, n in shared.items()}
        self.unknown = float(np.log1p(len(self.items)))
        found = defaultdict(list)
        for n, (_, words) in enumerate(self.items):
            size = window_size(len(words))
            prints = np.concatenate([fingerprints(words[i:i + size], size, size) for i in range(len(words) - size + 1)])
            found[size].append((prints, np.full(len(prints), n), np.arange(len(prints))))
        self.sizes = {}
        for size, parts in found.items():
            prints, item, offset = (np.concatenate(x) for x in zip(*parts, strict=True))
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            orders = [np.argsort(blocks[:, b], kind="stable") for b in range(BLOCKS)]
            starts = [np.searchsorted(blocks[o, b], np.arange(65537)) for b, o in enumerate(orders)]
            self.sizes[size] = prints, item, offset, orders, starts

    def _similarity(self, item: int, words: np.ndarray) -> float:
        mine, theirs = self.shingles[item], _shingles(words)
        both = total = 0.0
        for s in mine.keys() | theirs.keys():
            weight = self.weight.get(s, self.unknown)
            both += weight * min(mine[s], theirs[s])
            total += weight * max(mine[s], theirs[s])
        return both / total

    def search(self, texts: list[str | None], similarity: float) -> dict[tuple[int, int], tuple[float, int]]:
        """{(text, item): (similarity, first word)} of every item found in each text, at its best place."""
        hashes = [word_hashes(t) for t in texts]
        ends = np.cumsum([len(h) for h in hashes], dtype=np.int64)
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        candidates = set()
        for size, (prints, item, offset, orders, starts) in self.sizes.items():
            step = max(1, size // 2)
            seen = fingerprints(words, size, step)
            blocks = seen.view(np.uint16).reshape(-1, BLOCKS)
            for b in range(BLOCKS):
                first = starts[b][blocks[:, b]]
                n = starts[b][blocks[:, b].astype(np.int64) + 1] - first
                hit = np.flatnonzero(n)
                window = np.repeat(hit, n[hit])
                place = np.arange(len(window)) - np.repeat(np.cumsum(n[hit]) - n[hit], n[hit]) + np.repeat(first[hit], n[hit])
                known = orders[b][place]
                near = np.bitwise_count(seen[window] ^ prints[known]) <= RADIUS
                candidates.update(zip(item[known[near]].tolist(), (window[near] * step - offset[known[near]]).tolist(), strict=True))
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for item, start in candidates:
            length = len(self.items[item][1])
            text = int(np.searchsorted(ends, max(0, start) + length // 2, side="right"))  # where most of the passage lies
            if text == len(texts):
                continue
            low = int(ends[text]) - len(hashes[text])
            begin, stop = max(start, low), min(start + length, int(ends[text]))
            if stop - begin >= 0.8 * length - 1:
                value = self._similarity(item, words[begin:stop])
                if value >= similarity - 1e-9:  # sums of weights are rounded
                    key = text, self.items[item][0]
                    found[key] = max(found.get(key, (0.0, 0)), (value, begin - low))
        return found


def _indexes(benchmark: DataFrame, most_items: int) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of about ``most_items``, each small enough to travel with the tasks."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // most_items))
    for b in range(blocks):
        yield BenchmarkIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, most_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): every benchmark item that a document holds, at its best place.

    Documents without an item give no row; NULL and empty texts and items match nothing.
    """
    def searched(index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 250):
                    part = whole.slice(at, 250)
                    rows = [{"doc_id": part.column(0)[t].as_py(), "item_id": i, "similarity": s, "first_word": w}
                            for (t, i), (s, w) in index.search(part.column(1).to_pylist(), similarity).items()]
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "doc_id long, item_id long, similarity double, first_word long")

    first, *more = map(searched, _indexes(benchmark, most_items))
    for other in more:
        first = first.unionByName(other)
    return first


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, most_items: int = 20_000) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows are dropped where they are read."""
    for index in _indexes(benchmark, most_items):
        at_text = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index, at_text: int = at_text) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 250):
                    part = whole.slice(at, 250)
                    bad = {t for t, _ in index.search(part.column(at_text).to_pylist(), similarity)}
                    yield part.filter(pa.array([t not in bad for t in range(part.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, lake, "documents"), read_table(spark, lake, "benchmark"))
