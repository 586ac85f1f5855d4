"""Store token ids in wavelet matrices: compressed files that can be searched as they are.

Documents are tokenised in ascending order of their id and written as Parquet, one file per
range of ids.  Each row of a file is a block of about ``block_tokens`` tokens:

    documents, lengths   the block's document ids and their numbers of tokens
    start                tokens before the block in its file part
    planes               one bit-plane for each bit of an id, highest first: bit i of a plane is
                         that bit of the i-th token, after a stable sort by all higher planes
    ranks                set bits before every 512th place of every plane (little-endian uint32)

With the rank directory a token is read, counted or located through one bit in each plane
(``WaveletMatrix``), without unpacking the block.  Spark writes and reads the files, so they
can lie in any store, and a lost task is simply written again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulake.llm.tokens import encode_documents
from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table
from menulake.workspace import run_folder

ship_with_tasks(__name__)

STEP = 512
BLOCK = "part long, start long, documents array<long>, lengths array<long>, size long, planes binary, ranks binary"


class WaveletMatrix:
    """Rank and select over a sequence of ids, straight from its bit-planes."""

    def __init__(self, size: int, planes: bytes, ranks: bytes):
        self.size, width = size, -(-size // STEP) * STEP // 8
        self.planes = np.frombuffer(planes, np.uint8).reshape(-1, width)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(len(self.planes), -1)

    @staticmethod
    def build(ids: np.ndarray, bits: int) -> tuple[bytes, bytes]:
        """(planes, ranks) of ``ids``, all below 2**bits."""
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-len(ids) // STEP) * STEP
        planes, ranks = np.zeros((bits, width // 8), np.uint8), np.zeros((bits, width // STEP + 1), "<u4")
        for level in range(bits):
            bit = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
            packed = np.packbits(bit)
            planes[level, :len(packed)] = packed
            counts = np.bitwise_count(planes[level]).reshape(-1, STEP // 8).sum(1, dtype=np.uint32)
            np.cumsum(counts, out=ranks[level, 1:])
            ids = np.concatenate([ids[~bit], ids[bit]])
        return planes.tobytes(), ranks.tobytes()

    def _ones(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        block, rest = divmod(place, STEP)
        ones = int(self.ranks[level, block])
        if rest:
            row = self.planes[level, block * STEP // 8:]
            ones += int(np.bitwise_count(row[:rest // 8]).sum()) + (int(row[rest // 8]) >> (8 - rest % 8)).bit_count()
        return ones

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = self.size - int(self.ranks[level, -1]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before place ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self.ranks[level, -1])
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end`` (default: anywhere)."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def occurrence(self, token: int, n: int) -> int:
        """The place of the ``n``-th ``token``, counted from 0, found by bisecting the counts."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > n else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids, by undoing the sorts from the last plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros = self.size - int(self.ranks[level, -1])
            before = np.empty_like(ids)
            before[np.flatnonzero(~bit)] = ids[:zeros]
            before[np.flatnonzero(bit)] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = before
        return ids


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int = 2, bits: int = 16,
                 block_tokens: int = 1 << 19) -> None:
    """Tokenise ``docs`` (doc_id, text) in ascending order of doc_id and write the files to ``path``.

    A NULL or empty text is the single token ``end``.  ``bits`` must hold the vocabulary's largest id.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id().cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, parts, held, start, part = [], [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            planes, ranks = WaveletMatrix.build(np.concatenate(parts), bits)
            row = {"part": part, "start": start, "documents": names, "lengths": sizes, "size": held, "planes": planes, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row])

        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                some = whole.slice(at, 250)
                part = some.column(2)[0].as_py()
                ids, bounds = encode_documents(vocabulary, some.column(1).to_pylist(), end)
                names, sizes, parts = names + some.column(0).to_pylist(), sizes + np.diff(bounds).tolist(), [*parts, ids]
                held += len(ids)
                if held >= block_tokens:
                    yield block()
                    start, names, sizes, parts, held = start + held, [], [], [], 0
        if held:
            yield block()

    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from the decoded files."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("size").alias("n"))  # one row for each file part
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                part, start, names, lengths, size, planes, ranks = (c[row] for c in b.columns)
                ids = WaveletMatrix(size.as_py(), planes.as_py(), ranks.as_py()).decode().astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                sums = [zlib.crc32(ids[a:z]) for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sums), pa.int64()), names.values, pa.array(bounds[:-1] + start.as_py()),
                     lengths.values, pa.array(sums, pa.int64())], names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    stored = blocks.mapInArrow(run, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(part, start, n): how often a token occurs in each stored block, without decoding it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = [WaveletMatrix(s.as_py(), p.as_py(), r.as_py()).count(token) for s, p, r in zip(*b.columns[2:], strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(n, pa.int64())], names=["part", "start", "n"])

    blocks = spark.read.schema(BLOCK).parquet(path).select("part", "start", "size", "planes", "ranks")
    return blocks.mapInArrow(run, "part long, start long, n long")


def stored_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Write the token ids of all documents and read them back; the vocabulary lies in TOKENIZER_DIR."""
    path = run_folder(spark, "token_store")
    write_tokens(read_table(spark, lake, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)
