"""Token ids of whole texts, with the ids of repeated words looked up instead of computed again.

Both supported vocabularies split a text at white space before merging, so the ids of a
text are the concatenated ids of its pieces "white space run + word".  A worker encodes
each distinct piece once with the tokenizers library and keeps the result; natural text
repeats most of its words, which makes this several times faster than encoding whole texts.
The memory bound is ``max_pieces``: when it is reached, the store starts afresh.
"""

from __future__ import annotations

import gc
import os
import re

import numpy as np
import pyspark

from menulake.operators.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: White space as Unicode defines it; str.split() would also split at the separators U+001C to U+001F.
WHITE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

JOINED = 200  # new pieces encoded as one text


class _Numbers(dict):
    """Numbers pieces in the order of their first appearance and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        n = self[piece] = len(self)
        return n


class PieceEncoder:
    """Encodes batches of texts with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str, max_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        self.widths = None  # bytes of each id's text, where ids stand for the bytes of the text as it is
        if self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and not self.tokenizer.pre_tokenizer.add_prefix_space:
            vocabulary = self.tokenizer.get_vocab()
            self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.widths[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one letter for each byte
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Store the ids of new pieces.

        Pieces that begin with white space and hold a word keep their ids when they follow one another, so
        many are encoded as one text and its ids are dealt out by their place in it.
        """
        runs, apart = [], []
        for k, p in enumerate(pieces):
            (runs if p[0] in WHITE and p[-1] not in WHITE and "<" not in p else apart).append(k)
        length = len if self.widths is None else lambda piece: len(piece.encode())
        stop = np.cumsum([length(pieces[k]) for k in runs], dtype=np.int64)
        texts = ["".join([pieces[k] for k in runs[at:at + JOINED]]) for at in range(0, len(runs), JOINED)]
        flat, counts, before = [], [np.zeros(0, np.int64)], 0
        for at, e in zip(range(0, len(runs), JOINED), self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            ids = e.ids
            places = np.array([end for _, end in e.offsets], np.int64) if self.widths is None else np.cumsum(self.widths[ids])
            counts.append(np.diff(np.searchsorted(places, stop[at:at + JOINED] - before, side="right"), prepend=0))
            before = stop[min(at + JOINED, len(runs)) - 1]
            flat += ids
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[k] for k in apart], add_special_tokens=False)]
        counts.append(np.array([len(ids) for ids in alone], np.int64))
        flat += [i for ids in alone for i in ids]
        size, start = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        size[runs + apart] = found = np.concatenate(counts)
        start[runs + apart] = np.cumsum(found) - found + len(self.ids)
        self.start, self.size = np.concatenate([self.start, start]), np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.array(flat, np.uint32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        if len(self.numbers) > self.max_pieces:
            self._forget()
        was_on = gc.isenabled()
        gc.disable()  # millions of short strings live briefly here, none of them in cycles
        try:
            number = self.numbers.__getitem__
            parts = [np.fromiter(map(number, found), np.int64, len(found)) for found in map(PIECE.findall, texts)]
            new, self.numbers.new = self.numbers.new, []
            if new:
                self._learn(new)
        finally:
            if was_on:
                gc.enable()
        numbers = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        lengths = self.size[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.start[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
        text_ends = ends[np.cumsum([len(p) for p in parts], dtype=np.int64)]
        return self.ids[places], np.diff(text_ends, prepend=0)


def encoder(path: str) -> PieceEncoder:
    """The encoder for a vocabulary file, kept by the Python worker from task to task."""
    kept = pyspark.__dict__.setdefault("_token_encoders", {})  # this module itself travels anew with each task
    if path not in kept:
        kept[path] = PieceEncoder(path)
    return kept[path]


def encode_documents(path: str, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by the id ``end``, and where each document's ids begin (and the last end)."""
    ids, lengths = encoder(path).encode([t or "" for t in texts])
    ends = np.cumsum(lengths)
    return np.insert(ids, ends, end).astype("<u4"), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
