"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty or alternates user and assistant, from a user's
turn to an assistant's, after a system turn at most. Each row is kept,
given another role or deleted, and turns can be inserted; COSTS says what
that costs. Rows without text and repeated rows must go.

Dynamic programming runs over the rows with one best sequence of edits for
each role that the repaired part can end with. Sequences are linked nodes that
share their beginnings. Each node knows its ancestors 1, 2, 4, .. steps back
and a hash of all edits up to it, so that two sequences of equal cost are
compared by searching for the end of their longest common beginning. Equal
hashes are checked against the edits themselves.

Whatever all sequences still in play begin with is settled: those rows leave
the task and their nodes are dropped. So a conversation of any length passes
through without being held whole.

Defined results: a conversation's rows are ordered by turn, then role and
text, nulls first. Null roles and texts are empty. Only the first letter of
a role counts for the structure. Rows without a conversation id form one
conversation. Further columns are left out. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.text import chunks

#: Of keeping a row, giving it another role, deleting it, and inserting an empty turn.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Of each row with a text cut short that stays.
CUT_SHORT = 1
ROLES = {"u": "user", "a": "assistant"}
#: The role that follows each last role.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_WHITESPACE = " \t\n\v\f\r"
_MODULUS = (1 << 61) - 1
_SETTLE_AFTER = 256  # rows in play before looking for settled ones


class Edits:
    """A sequence of edits: its last one, linked with its beginnings."""

    __slots__ = ("back", "edit", "hash", "length")

    def __init__(self, edit: str = "", before: Edits | None = None):
        self.edit, self.back, self.length, self.hash = edit, [], 0, 0
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * 1_000_003 + ord(edit)) % _MODULUS
            node, k = before, 0
            while node:
                self.back.append(node)  # 2 ** k steps back
                node, k = (node.back[k] if k < len(node.back) else None), k + 1

    def beginning(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        found, node = [], self
        while node.back:
            found.append(node.edit)
            node = node.back[0]
        return "".join(reversed(found))


def _equal(a: Edits, b: Edits) -> bool:
    while a is not b and a.edit == b.edit and a.back and b.back:
        a, b = a.back[0], b.back[0]
    return a is b or not (a.back or b.back)


def precedes(a: Edits, b: Edits) -> bool:
    """Whether the edits of a come before those of b in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.beginning(length), b.beginning(length)
    if x.hash == y.hash:
        return a.length < b.length if _equal(x, y) else a.text() < b.text()
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and x.back[k].hash != y.back[k].hash:
            x, y = x.back[k], y.back[k]
    return x.edit < y.edit if _equal(x.back[0], y.back[0]) else a.text() < b.text()


def _offer(best: dict, last: str, cost: int, before: Edits, edit: str) -> None:
    """Adds an edit if that is the best way to end with this role."""
    have = best.get(last)
    if have and have[0] < cost:
        return
    edits = Edits(edit, before)
    if not have or cost < have[0] or precedes(edits, have[1]):
        best[last] = cost, edits


def _with_inserted(best: dict) -> dict:
    """Also ends that inserted turns reach, without ends that can't become the best."""
    for last in ("", "s", "a", "u"):
        if last in best:
            cost, edits = best[last]
            _offer(best, _NEXT[last], cost + COSTS["I"], edits, "I")
    least = best["a"][0]  # can go on like any other, but for a system turn
    return {last: x for last, x in best.items()
            if last in ("u", "a") or x[0] <= least + (COSTS["D"] if last == "" else 0)}


def _after(best: dict, role: str, fault: str | None) -> dict:
    """The best edits by last role after one more row."""
    found: dict = {}
    stays = CUT_SHORT if fault == "truncated" else 0
    for last, (cost, edits) in best.items():
        _offer(found, last, cost + COSTS["D"], edits, "D")
        if fault in (None, "truncated"):
            if role == _NEXT[last] or (role, last) == ("s", ""):
                _offer(found, role, cost + COSTS["K"] + stays, edits, "K")
            _offer(found, _NEXT[last], cost + COSTS["R"] + stays, edits, "R")
    return _with_inserted(found)


def _applied(edits: str, last: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The rows with their edits, inserted turns among them; last is the role before."""
    for edit in edits:
        turn, role, text, fault = (None, None, "", None) if edit == "I" else next(rows)
        new = role
        if edit in "RI":
            new = ROLES[_NEXT[last]]
        if edit != "D":
            last = new[:1]
        yield edit, turn, role, new if edit != "D" else None, text, fault


def _faults(rows: Iterator[tuple]) -> Iterator[tuple]:
    """turn, role, text and first fault of each row; texts of blank and repeated rows are dropped."""
    seen = set()
    for turn, role, text in rows:
        end = text.rstrip(_WHITESPACE)[-1:]
        key = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not end else "duplicate" if key in seen else None if end in ".!?" else "truncated")
        seen.add(key)
        yield turn, role, text if fault in (None, "truncated") else "", fault


def edits_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """edit, turn, role, new_role, text and fault of each edit, for the (turn, role, text) of a conversation."""
    waiting, last, look_at = [], "", _SETTLE_AFTER
    best = _with_inserted({"": (0, Edits())})
    for row in _faults(rows):
        waiting.append(row)
        best = _after(best, row[1][:1], row[3])
        if len(waiting) >= look_at:
            texts = {k: edits.text() for k, (_, edits) in best.items()}
            settled = commonprefix(list(texts.values()))
            for edit in _applied(settled, last, iter(waiting)):
                last = edit[3][:1] if edit[3] else last
                yield edit
            del waiting[:len(settled) - settled.count("I")]
            linked = _linked([t[len(settled):] for t in texts.values()])
            best = {k: (cost, edits) for (k, (cost, _)), edits in zip(best.items(), linked, strict=True)}
            look_at = max(_SETTLE_AFTER, 2 * len(waiting))
    ends = [best[k] for k in ("", "a") if k in best]
    least = min(cost for cost, _ in ends)
    yield from _applied(min(edits.text() for cost, edits in ends if cost == least), last, iter(waiting))


def _linked(texts: list[str]) -> list[Edits]:
    """Sequences of these edits that share their beginnings."""
    made: list[tuple[str, Edits]] = [("", Edits())]
    for text in texts:
        node = max((edits.beginning(len(commonprefix([text, t]))) for t, edits in made), key=lambda x: x.length)
        for edit in text[node.length:]:
            node = Edits(edit, node)
        made.append((text, node))
    return [edits for _, edits in made[1:]]


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order within a partition.

    Columns: conv_id, position, edit (K kept, R new role, D deleted, I inserted),
    turn and role of the row (null if inserted), new_role (null if deleted), text,
    and fault (blank, duplicate, truncated or null). The rows with a new_role are
    the repaired conversation; texts of blank and repeated rows are left out.
    """
    rows = turns.select(turns[conv_id].alias("conv_id"), turns[turn].cast("long").alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = rows.schema["conv_id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, texts in chunks(batches):
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role")), texts.to_pylist(),
                           strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, position, *edit) for conv, rows in groupby(read(batches), itemgetter(0))
                 for position, edit in enumerate(edits_of(row[1:] for row in rows)))
        for some in batched(found, 1000):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names)

    names = ["conv_id", "position", "edit", "turn", "role", "new_role", "text", "fault"]
    types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
    return ordered.mapInArrow(run, f"conv_id {id_type.simpleString()}, position long, edit string, turn long, "
                                   "role string, new_role string, text string, fault string")


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation from its edits as repair() returns them.

    gaps (missing numbers between the least and greatest turn); rows that are
    blank, duplicate or truncated; illegal (neighbouring rows whose roles can't
    follow each other); cost; audit (the edits' letters); and repaired_sha256 of
    role:text of the repaired turns, joined by line breaks.
    """
    names = ["conv_id", "edit", "turn", "role", "new_role", "text", "fault"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in names), strict=True)

    def summary(conv, rows: Iterator[tuple]) -> tuple:
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        gaps = illegal = cost = 0
        audit, digest, before, last, between = [], hashlib.sha256(), None, None, ""
        for _, edit, turn, role, new_role, text, fault in rows:
            audit.append(edit)
            cost += COSTS[edit] + (CUT_SHORT if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    counts[fault] += 1
                illegal += last is not None and last[:1] + role[:1] not in ("su", "ua", "au")
                last = role
                if turn is not None:
                    gaps += max(0, turn - before - 1) if before is not None else 0
                    before = turn
            if new_role is not None:
                digest.update(f"{between}{new_role}:{text}".encode())
                between = "\n"
        return conv, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (summary(conv, rows) for conv, rows in groupby(read(batches), itemgetter(0)))
        for some in batched(found, 1000):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], out)

    id_type = edits.schema["conv_id"].dataType
    out = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.string(), pa.string()]
    return edits.mapInArrow(run, f"conv_id {id_type.simpleString()}, gaps long, blank long, duplicate long, "
                                 "truncated long, illegal long, cost long, audit string, repaired_sha256 string")
