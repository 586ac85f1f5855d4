"""Pack tokenised documents into training sequences by bounded-space best fit.

Only documents longer than a sequence are cut.  Each task packs its own share of the pieces:
a piece goes into the open sequence whose free space it fills best, found in a bitset with
one bit for each amount of free space.  A fixed number of sequences stays open; when a new
one is needed beyond that, the fullest is closed.  Pieces come longest first, so that short
ones fill the gaps.  A share has about ``share_rows`` pieces whatever the size of the corpus,
which bounds memory and leaves less than one open sequence's worth of waste in thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.llm.tokens import encode_documents
from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

ship_with_tasks(__name__)

PIECE = "piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Sequences with room left, by their free space."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open, self.open, self.begun = size, most_open, 0, 0
        self.filled = 0  # bit n is set while a sequence with n free places is open
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.filled &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``size`` tokens."""
        fitting = self.filled >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.begun
            self.begun += 1
            if self.open >= self.most_open:
                self._take((self.filled & -self.filled).bit_length() - 1)
        if space > length:
            self.by_space[space - length].append(sequence)
            self.filled |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space


def document_pieces(docs: DataFrame, vocabulary: str, end: int, size: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token pieces of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                ids, bounds = encode_documents(vocabulary, part.column(1).to_pylist(), end)
                rows = [(d, n, start, min(size, b - a - start), zlib.crc32(ids[a + start:min(b, a + start + size)]))
                        for d, a, b in zip(part.column(0).to_pylist(), bounds.tolist(), bounds[1:].tolist(), strict=False)
                        for n, start in enumerate(range(0, b - a, size))]
                columns = list(zip(*rows, strict=True))
                types = [part.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def pack_pieces(pieces: DataFrame, size: int, most_open: int = 32_768, share_rows: int = 50_000) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``."""
    shares = max(1, -(-pieces.count() // share_rows))
    dealt = pieces.repartition(shares, F.xxhash64(*[F.col(c) for c in pieces.columns]))
    dealt = dealt.sortWithinPartitions(F.desc("length"), *[c for c in pieces.columns if c != "length"])
    dealt = dealt.withColumn("_share", F.spark_partition_id().cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(size, most_open)
        for b in batches:
            placed = np.array([sequences.place(n) for n in b.column("length").to_pylist()], np.int64).reshape(-1, 2)
            share = b.column("_share").to_numpy() << 40
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(share + placed[:, 0]), pa.array(placed[:, 1])],
                                             names=[*b.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 0, size: int = 2048) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``size`` tokens.

    A NULL or empty text is the single token ``end``.  Repeated rows are packed each on their own.
    """
    pieces = write_and_reload(document_pieces(docs, vocabulary, end, size), run_folder(docs.sparkSession, "pieces"))
    return pack_pieces(pieces, size)


def packed_documents(spark: SparkSession, lake: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, lake, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
