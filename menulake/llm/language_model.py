"""Score texts with an interpolated modified Kneser-Ney model of word sequences counted by Spark.

Counting.  Words are counted first and numbered by frequency in each shard of the hash space.  Each task
then counts the sequences of ``order`` word numbers in its documents; the sums travel in packed arrays,
one for each shard, and are added up shard by shard.  Hashes spread a frequent word's sequences over
all shards, so none grows with a hot word.  The sequences of one length then yield those that are a word
shorter, down to single words.

Storing.  A table is a folder of shards, each a file with a sorted array of hashes and the numbers that
belong to them.  ``words`` has each word's count and number, and ``grams3`` (at order 3) each longest
sequence's count.  ``grams2`` and ``grams1`` have for each shorter sequence how many different words precede
it, how often it precedes another word, and after how many successors seen once, twice or more.  Most
sequences share their numbers with many others, so a shard keeps each combination once.

Scoring.  Workers map the files into memory and look up only what a batch of texts holds, so a
model larger than a worker's memory still works.  The probability of word w after h is

    max(c(h, w) - D(c), 0) / c(h) + backoff(h) * p(w after h without its first word),

with p(w) after nothing from the number of different words before w, interpolated with an even share
for each known word and one unknown.  Tables lie in the shared checkpoint folder; where that is no
mounted file system, a worker copies the shards that it opens to an unnamed temporary file.
"""

from __future__ import annotations

import re
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table
from menulake.workspace import run_folder

ship_with_tasks(__name__)

PACKED = "table string, shard int, words binary, codes binary, sums binary"
PACKED_ARROW = pa.schema([("table", pa.string()), ("shard", pa.int32()), *[(c, pa.binary()) for c in ("words", "codes", "sums")]])
END = np.uint64(1)  # hash of a text's end; no word's hash is replaced by it in practice
START, UNKNOWN = np.uint64(0), np.uint64(2**64 - 1)  # numbers of what lies before a text, and of words not in the model
SPREAD, FACTOR = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
BUCKET_BITS = 14  # hash bits below those of the shard that are not stored, but looked up in a list of starts
OPEN_SHARDS = 8192  # of a table in one worker; Linux allows some 65,000 maps


def _gram_keys(columns: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each column of 64-bit numbers."""
    key = np.zeros(columns.shape[1], np.uint64)
    for c in columns:
        key = (key ^ (c * SPREAD)) * FACTOR
        key = key ^ (key >> np.uint64(32))
    return key


def _added(words: np.ndarray, sums: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order with their words, and the sums of their rows."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return words[:, order[first]], np.add.reduceat(sums[order], first, axis=0) if len(keys) else sums, keys[first]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, and the place of each key among them."""
    found = pa.array(keys).dictionary_encode()  # by hashing, which is faster than sorting
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _coded(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``sums``, and the place of each row among them."""
    different, codes = _distinct(_gram_keys(np.ascontiguousarray(sums.T).view(np.uint64)))
    row = np.empty(len(different), np.int64)
    row[codes] = np.arange(len(codes))
    return sums[row], codes.astype(np.min_scalar_type(max(0, len(row) - 1)))


def _squeezed(a: np.ndarray) -> bytes:
    """Compressed with bytes of equal rank together; small numbers in wide types take little."""
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(a.size, -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _starts(first: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers begin."""
    return np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))


def _split(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(shard, first, end) of the shards that sorted keys touch."""
    if not len(keys):
        return []
    shards = keys >> np.uint64(64 - bits)
    first = _starts(shards)
    return [(int(shards[a]), int(a), int(b)) for a, b in zip(first, [*first[1:], len(keys)], strict=True)]


def _packed(table: str, bits: int, words: np.ndarray, sums: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row for each shard of the sorted keys: its sequences, the first two words as differences, and their sums.

    Sequences are in the order of those two words, which keeps differences small; with numbers of over 32 bits they are
    only less small.
    """
    rows = []
    for shard, a, b in _split(keys, bits):
        order = a + np.argsort(words[0, a:b] << np.uint64(32) | words[min(1, len(words) - 1), a:b])
        part = words[:, order]
        starts = _starts(part[0])
        if len(part) > 1:
            second = np.diff(part[1], prepend=np.uint64(0))
            second[starts] = part[1, starts]
            part[1] = second
        part[0] = np.diff(part[0], prepend=np.uint64(0))
        different, codes = _coded(sums[order])
        rows.append({"table": table, "shard": shard, "words": _squeezed(part), "codes": _squeezed(codes.astype(np.uint32)),
                     "sums": _squeezed(different)})
    return pa.RecordBatch.from_pylist(rows, PACKED_ARROW)


def _unpacked(length: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, sums = [], []
    for w, c, s in zip(rows["words"], rows["codes"], rows["sums"], strict=True):
        part, codes = _restored(w.as_py(), np.uint64).reshape(length, -1), _restored(c.as_py(), np.uint32)
        part[0] = np.cumsum(part[0])
        if length > 1:
            starts, total = _starts(part[0]), np.cumsum(part[1])
            part[1] = total - np.repeat(total[starts] - part[1, starts], np.diff(starts, append=len(codes)))
        words.append(part)
        different = _restored(s.as_py(), np.float64)
        sums.append(different.reshape(codes.max() + 1, -1)[codes])
    words = np.concatenate(words, axis=1)
    return _added(words, np.concatenate(sums), _gram_keys(words))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


class HashTable:
    """Sorted hashes with their numbers in a folder, mapped into memory shard by shard as they are needed.

    A stored hash has 32 bits below those that its shard and its bucket give, so of a hundred million unknown
    keys about one is taken for a known one.
    """

    def __init__(self, folder: str, name: str, bits: int, columns: int):
        self.folder, self.name, self.bits, self.columns, self.open = folder, name, bits, columns, {}

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket within the shard, and the 32 bits below."""
        below = keys << np.uint64(self.bits)
        return (below >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), (below << np.uint64(BUCKET_BITS) >> np.uint64(32)).astype(np.uint32)

    def write(self, shard: int, keys: np.ndarray, sums: np.ndarray) -> None:
        store, path = _store(self.folder)
        store.create_dir(path, recursive=True)
        buckets, stored = self._places(keys)
        different, codes = _coded(sums)
        starts = np.searchsorted(buckets, np.arange((1 << BUCKET_BITS) + 1)).astype(np.uint32)
        with store.open_output_stream(f"{path}/{self.name}-{shard}") as out:  # a retried task writes the same bytes
            for part in (np.array([len(keys), len(different)]), different.astype(np.float64), starts, stored, codes):
                out.write(part.tobytes())

    def _mapped(self, shard: int) -> np.ndarray | None:
        store, path = _store(self.folder)
        path = f"{path}/{self.name}-{shard}"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, np.uint8, "r")
        with store.open_input_stream(path) as stored, tempfile.TemporaryFile() as local:
            shutil.copyfileobj(stored, local)
            local.flush()
            return np.memmap(local, np.uint8, "r")

    def _shard(self, shard: int) -> list[np.ndarray] | None:
        """Different rows of numbers, starts of the buckets, hashes, and the row of each hash."""
        if shard not in self.open:
            if len(self.open) >= OPEN_SHARDS:
                self.open.pop(next(iter(self.open)))
            data = self._mapped(shard)
            if data is not None:
                n, different = data[:16].view(np.int64)
                ends = np.cumsum([16, different * self.columns * 8, ((1 << BUCKET_BITS) + 1) * 4, n * 4])
                kinds = np.float64, np.uint32, np.uint32, np.min_scalar_type(max(0, int(different) - 1))
                data = [data[a:b].view(kind) for a, b, kind in zip(ends, [*ends[1:], len(data)], kinds, strict=True)]
            self.open[shard] = data
        return self.open[shard]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each of the sorted ``keys``, zeros for those not stored."""
        out = np.zeros((len(keys), self.columns))
        for shard, a, b in _split(keys, self.bits):
            if (opened := self._shard(shard)) is None:
                continue
            different, starts, known, codes = opened
            bucket, want = self._places(keys[a:b])
            low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            step = 1 << int((end - low).max()).bit_length()
            while step := step >> 1:  # halves all ranges at once
                after = low + step
                low = np.where((after <= end) & (known[np.minimum(after, len(known)) - 1] < want), after, low)
            at = np.minimum(low, len(known) - 1)
            hit = (low < end) & (known[at] == want)
            out[a:b][hit] = different.reshape(-1, self.columns)[codes[at[hit]]]
        return out

    def find_columns(self, columns: np.ndarray) -> np.ndarray:
        """The numbers of each column of word numbers (of word hashes in the table of words)."""
        keys, at = _distinct(_gram_keys(columns))
        order = np.argsort(keys)
        numbers = np.empty((len(keys), self.columns))
        numbers[order] = self.find(keys[order])
        return numbers[at]


def _numbered(words: HashTable, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and number of each word."""
    count, number = words.find_columns(hashes[None]).T
    return count, np.where(count > 0, number.astype(np.uint64), UNKNOWN)


def _token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text followed by its end; and the number of tokens of each."""
    digest = xxhash.xxh3_64_intdigest
    split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]  # bytes: only A-Z, ASCII white space
    flat = np.array([h for words in split for h in (*map(digest, words), int(END))], np.uint64)
    return flat, np.array([len(w) + 1 for w in split], np.int64)


def _grams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Each token below the ``order`` - 1 tokens before it; what lies before a text is its start."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack([np.where(place >= back, np.roll(tokens, back), START) for back in range(order - 1, -1, -1)])


def _columns(table: str, order: int) -> int:
    return {"words": 2, f"grams{order}": 1}.get(table, 5)


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from the numbers of entries counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = np.maximum(n, 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])


class KneserNey:
    """The model: its tables and the few totals that go with them."""

    def __init__(self, folder: str, bits: int, order: int, totals: dict[str, np.ndarray]):
        """``totals``: of each table the sum, the number of entries, and how many are 1, 2, 3 and 4."""
        self.order = order
        self.tables = {t: HashTable(folder, t, bits, _columns(t, order)) for t in totals}
        self.tokens, self.known = totals["words"][:2]
        self.discounts = [_discounts(totals[f"grams{n}"][2:]) for n in range(1, order + 1)]
        kinds, entries, once, twice = totals["grams1"][:4]
        self.kinds = kinds  # different pairs
        spare = self.discounts[0][1:] @ [once, twice, entries - once - twice]
        self.even = (spare / kinds if kinds else 1.0) / (self.known + 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Per text: tokens, known tokens, log10 probability by word counts alone, and by the model."""
        tokens, lengths = _token_hashes(texts)
        starts = np.cumsum(lengths) - lengths
        count, numbers = _numbered(self.tables["words"], tokens)
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.known + 1)))
        grams = _grams(numbers, lengths, self.order)
        p, context = self.even, None
        for n, discount in enumerate(self.discounts, 1):
            found = self.tables[f"grams{n}"].find_columns(grams[-n:])
            seen = found[:, 0]
            left = np.maximum(seen - discount[np.minimum(seen, 3).astype(int)], 0)
            if n == 1:
                p = left / max(1.0, self.kinds) + p
            else:
                total = np.maximum(context[:, 1], 1)
                p = left / total + np.where(context[:, 1] > 0, context[:, 2:] @ discount[1:] / total, 1.0) * p
            if n < self.order:  # the words before a token are the sequence that ends one token earlier
                context = np.roll(found, 1, axis=0)
                context[starts] = self.tables[f"grams{n}"].find_columns(np.full((n, 1), START))
        return np.stack([lengths, np.add.reduceat((count > 0).astype(float), starts), np.add.reduceat(base, starts),
                         np.add.reduceat(np.log10(p), starts)], axis=1)


def _totals(table: str, shard: int, seen: np.ndarray) -> pa.RecordBatch:
    """Of a shard: the sum, the number of entries, and how many are 1, 2, 3 and 4."""
    totals = np.array([seen.sum(), np.count_nonzero(seen), *[np.count_nonzero(seen == n) for n in (1, 2, 3, 4)]])
    return pa.RecordBatch.from_pylist([{"table": f"total of {table}", "shard": shard, "sums": totals.tobytes()}], PACKED_ARROW)


def train(docs: DataFrame, order: int = 3, shard_chars: int = 1 << 24) -> KneserNey:
    """Count ``text`` of ``docs`` and store the model in the shared checkpoint folder.

    A word's probability depends on the ``order`` - 1 words before it; ``order`` is 2 or more.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language_model")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(4, (chars // shard_chars).bit_length())
    tables = {t: HashTable(folder, t, bits, _columns(t, order)) for t in ("words", *[f"grams{n}" for n in range(1, order + 1)])}

    def counted(table: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed counts of a task's words or longest sequences, sent whenever four million are held."""
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            found = np.concatenate(held, axis=1)
            held.clear()
            return _packed(table, bits, *_added(found, np.ones((found.shape[1], 1)), _gram_keys(found)))

        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                tokens, lengths = _token_hashes(whole.column(0).slice(at, 1000).to_pylist())
                held.append(tokens[None] if table == "words" else _grams(_numbered(tables["words"], tokens)[1], lengths, order))
                if sum(h.shape[1] for h in held) > 4_000_000:
                    yield packed()
        if held:
            yield packed()

    def store_words(rows: pa.Table) -> pa.Table:
        """Write a shard of words with their counts and numbers, frequent words first."""
        shard = rows["shard"][0].as_py()
        _, sums, keys = _unpacked(1, rows)
        number = np.empty(len(keys))
        number[np.argsort(-sums[:, 0], kind="stable")] = np.arange(len(keys)) * 2.0**bits + shard + 1
        tables["words"].write(shard, keys, np.stack([sums[:, 0], number], axis=1))
        return pa.Table.from_batches([_totals("words", shard, sums[:, 0])])

    def store(rows: pa.Table) -> pa.Table:
        """Write a shard of a table; give its totals, and what its sequences add to those a word shorter."""
        table, shard = rows["table"][0].as_py(), rows["shard"][0].as_py()
        if table.startswith("total of "):
            return rows
        length = int(table.removeprefix("grams"))
        words, sums, keys = _unpacked(length, rows)
        tables[table].write(shard, keys, sums)
        seen = sums[:, 0]
        out = [_totals(table, shard, seen)]
        if length > 1:
            words, seen = words[:, seen > 0], seen[seen > 0]
            none = np.zeros(len(seen))
            as_context = np.stack([none, seen, seen == 1, seen == 2, seen > 2], axis=1)
            before = np.where(words[1] == START, seen, 1)  # only the start precedes a start, so its sequences keep their counts
            shorter = np.concatenate([words[:-1], words[1:]], axis=1)
            added = np.concatenate([as_context, np.stack([before, none, none, none, none], axis=1)])
            out.append(_packed(f"grams{length - 1}", bits, *_added(shorter, added, _gram_keys(shorter))))
        return pa.Table.from_batches(out)

    texts = docs.select("text")
    found = texts.mapInArrow(lambda batches: counted("words", batches), PACKED).groupBy("shard").applyInArrow(store_words, PACKED).collect()
    rows = texts.mapInArrow(lambda batches: counted(f"grams{order}", batches), PACKED)
    for _ in range(order):
        rows = rows.groupBy("table", "shard").applyInArrow(store, PACKED)
    totals = {t: np.zeros(6) for t in tables}
    for row in found + rows.select("table", "sums").collect():
        totals[row["table"].removeprefix("total of ")] += np.frombuffer(row["sums"])
    return KneserNey(folder, bits, order, totals)


def score_texts(docs: DataFrame, model: KneserNey) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document.

    A text's tokens are its words and its end, so a NULL or empty text has one.  Scores are log10
    probabilities of the whole text; 10 ** (-score / n_tokens) is its perplexity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                part = whole.slice(at, 1000)
                n, known, base, score = model.score(part.column(1).to_pylist()).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from training."""
    docs = read_table(spark, lake, "documents")
    model = train(docs.where(fold(10) != 0))
    scored = score_texts(docs, model)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(int(model.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
