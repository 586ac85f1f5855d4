"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  Turns may be kept, given the other role, deleted, or inserted
with empty text; the cheapest edits win, and among equally cheap ones those whose initials D, I, K, R
come first.

The rows of a conversation reach one task, sorted by turn, and stream through it in Arrow batches, so
a conversation may be longer than memory.  A first pass runs from the last row to the first and keeps
only the cost to finish from each of four states; the best edit in every state takes two bits, and one
byte per row is written out in chunks.  A second pass runs forward, meets each chunk just before
the rows it belongs to, follows the edits and hashes the repaired text as it goes by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulake.operators.shipping import ship_with_tasks

ship_with_tasks(__name__)

CHUNK = 1 << 16
EDITS = "DIKR"  # delete, insert, keep, change the role
START, SYSTEM, USER, ASSISTANT = range(4)  # a state is the role of the last turn that stays
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
MADE = (USER, USER, ASSISTANT, USER)  # the turn that an edit can make after each state
NAMES = {USER: "user", ASSISTANT: "assistant"}
TO_FINISH = (0, 10, 5, 0)  # cost of the turns to insert at the end
ORDER = ["conv_id", "has_turn", "turn", "role", "digest"]
TOTALS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@cache
def best_edits(later: tuple[int, ...], initial: str, useless: bool, cut_off: bool) -> tuple[tuple[int, ...], int]:
    """Costs to finish from each state before a row, given those after it, and the best edits, two bits a state."""
    stay = 5 * cut_off
    found = []
    for state in range(4):
        options = [(2 + later[state], 0)]
        if not useless:
            options.append((1 + stay + later[MADE[state]], 3))
            if (state, initial) in NEXT:
                options.append((stay + later[NEXT[state, initial]], 2))
        found.append(min(options))
    for _ in range(3):  # an inserted turn may call for another one
        found = [min(found[s], (5 + found[MADE[s]][0], 1)) for s in range(4)]
    return tuple(c for c, _ in found), sum(edit << 2 * s for s, (_, edit) in enumerate(found))


class _Backward:
    """One conversation, read from its last row to its first."""

    def __init__(self, conv_id: int):
        self.conv_id, self.later, self.spent = conv_id, TO_FINISH, 0
        self.edits, self.chunks, self.key, self.after = bytearray(), 0, None, None
        self.turns, self.counts = [None, None, 0], [0, 0, 0, 0]  # last, current and number of turns; faults

    def add(self, key: tuple, blank: bool, repeated: bool, cut_off: bool) -> None:
        has_turn, turn, role, _ = key
        if has_turn and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if blank or repeated or cut_off:
            self.counts[0 if blank else 1 if repeated else 2] += 1
        initial = role[:1]
        if self.after is not None and initial + self.after not in ("su", "ua", "au"):
            self.counts[3] += 1
        costs, edits = best_edits(self.later, initial, blank or repeated, cut_off and not (blank or repeated))
        low = min(costs)  # costs stay small, so few different steps occur and all are remembered
        self.later, self.spent = tuple(c - low for c in costs), self.spent + low
        self.edits.append(edits)
        self.key, self.after = key, initial

    def chunk(self, whole: bool) -> tuple:
        """The edits since the last chunk; the chunk with the first row also has the totals."""
        self.chunks += 1
        last, first, n = self.turns
        totals = [last - first + 1 - n if n else 0, *self.counts, self.spent + self.later[START]] if whole else None
        edits, self.edits = bytes(reversed(self.edits)), bytearray()
        return self.conv_id, *self.key, -self.chunks, edits, totals


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, talk = [*ORDER, "place", "edits", "totals"], None
    for rows in batches:
        out = []
        for conv_id, *key, blank, repeated, cut_off in rows.itertuples(index=False, name=None):
            if talk is None or conv_id != talk.conv_id:
                if talk is not None:
                    out.append(talk.chunk(True))
                talk = _Backward(conv_id)
            elif len(talk.edits) == CHUNK:
                out.append(talk.chunk(False))
            talk.add(tuple(key), blank, repeated, cut_off)
        yield pd.DataFrame(out, columns=columns)
    if talk is not None:
        yield pd.DataFrame([talk.chunk(True)], columns=columns)


class _Forward:
    """One conversation, repaired from its first row to its last."""

    def __init__(self, conv_id: int, totals: list[int]):
        self.conv_id, self.totals, self.state = conv_id, totals, START
        self.edits, self.at, self.audit, self.digest = b"", 0, bytearray(), hashlib.sha256()

    def meet(self, edits: bytes) -> None:
        self.edits, self.at = self.edits[self.at:] + edits, 0

    def _say(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.state != START else ''}{role}:{text}".encode("utf-8", "replace"))

    def _insert(self) -> None:
        made = MADE[self.state]
        self.audit += b"I"
        self._say(NAMES[made], "")
        self.state = made

    def add(self, role: str, text: str) -> None:
        edits = self.edits[self.at]
        self.at += 1
        while (edit := EDITS[edits >> 2 * self.state & 3]) == "I":
            self._insert()
        self.audit += edit.encode()
        if edit != "D":
            state = NEXT[self.state, role[:1]] if edit == "K" else MADE[self.state]
            self._say(role if edit == "K" else NAMES[state], text)
            self.state = state

    def result(self) -> tuple:
        while self.state in (SYSTEM, USER):
            self._insert()
        return self.conv_id, *self.totals, self.audit.decode(), self.digest.hexdigest()


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, talk = ["conv_id", *TOTALS, "audit", "repaired_sha256"], None
    for rows in batches:
        out = []
        for conv_id, role, place, text, edits, totals in rows.itertuples(index=False, name=None):
            if place == 0:
                talk.add(role, text)
                continue
            if totals is not None:
                if talk is not None:
                    out.append(talk.result())
                talk = _Forward(conv_id, totals)
            talk.meet(edits)
        yield pd.DataFrame(out, columns=columns)
    if talk is not None:
        yield pd.DataFrame([talk.result()], columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    A turn's first fault counts: it is blank, repeats an earlier turn, or is cut off before a full stop, exclamation or
    question mark.  Blank and repeated turns must go; deleting costs 2, changing a role 1, inserting 5, and a cut-off
    turn that stays 5.  Returns per conversation ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours before the repair, its ``cost``, the initials of
    its edits (``audit``) and the SHA-256 of the repaired ``role:text`` lines.

    NULL roles and texts count as one space, NULL turns come first, equal turn numbers are taken by role and digest
    of the text, a NULL ``conv_id`` counts as conversation -1, an empty table gives no rows, and other columns are not read.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.md5("text"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    # Rank copies apart from the texts, so that only digests are sorted.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("has_turn", "turn")) > 1
    facts = rows.select(*ORDER, blank.alias("blank"), cut_off.alias("cut_off")).withColumn("repeated", earlier)
    facts = facts.select(*ORDER, "blank", "repeated", "cut_off").repartition("conv_id")
    facts = facts.sortWithinPartitions(*[F.col(c).desc() for c in ORDER], F.col("repeated").desc())
    key = "conv_id long, has_turn boolean, turn long, role string, digest string"
    chunks = facts.mapInPandas(_choose, f"{key}, place int, edits binary, totals array<long>")
    both = rows.withColumn("place", F.lit(0)).unionByName(chunks, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions(*ORDER, "place").select("conv_id", "role", "place", "text", "edits", "totals")
    return both.mapInPandas(_repair, f"conv_id long, {', '.join(f'{c} long' for c in TOTALS)}, audit string, repaired_sha256 string")
