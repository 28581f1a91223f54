"""Formats conversations for training at token level.

Each turn's marker, text and end are encoded separately and joined: markers
become reserved ids past the tokenizer's vocabulary, which no text can
produce. A mask marks the ids that bear loss, here those of the assistant's
texts; it comes from running sums over the segments' lengths. Control strings
that occur in a text get a backslash in front, one more if they have some, so
the formatted text is as unambiguous as the ids, and texts come back exactly.

Defined results: turns are ordered by turn, then role and text, nulls first;
repeated rows are repeated turns. A null text is empty, a null role is the
empty role; line breaks in a role's name are escaped. Rows without a
conversation id form one conversation. Rows are sorted within partitions and
pass through tasks one by one, so a conversation of any length needs no more
memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import chunks
from ledgerline.llm.tokens import Encoder, encoder, encoding

ROLES = {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
OTHER_ROLE = "### Turn: "  # followed by the role's name and a line break
END = "\n</turn>\n"
_CONTROL = re.compile(r"\\*(?:### (?:System|User|Assistant|Turn):|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### (?:System|User|Assistant|Turn):|</turn>))")


def escape(text: str) -> str:
    """Puts a backslash before each control string and the backslashes before it."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _name(role: str) -> str:
    """A role's name on one line: line breaks and backslashes as in a string literal."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def _markers(vocabulary: int) -> dict[int, str]:
    """The reserved ids, counted from the end of the vocabulary, and the strings they stand for."""
    return dict(enumerate([*ROLES.values(), OTHER_ROLE, END], vocabulary))


def format_turns(turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn, in order within a partition: conv_id, position, ids and loss_mask (a bit list as bytes).

    A conversation's sequence is the ids of its turns by position.
    """
    rows = turns.select(turns[conv_id].alias("conv_id"), turns[turn].alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding(tokenizer) as encode:
            yield from formatted(batches, encode)

    def formatted(batches: Iterator[pa.RecordBatch], encode: Encoder) -> Iterator[pa.RecordBatch]:
        marker_ids = {s: i for i, s in _markers(encode.tokenizer.get_vocab_size()).items()}
        last, position = object(), 0
        for batch, texts in chunks(batches):
            ids, counts = encode.encode(pa.array([escape(x) for x in texts.to_pylist()], pa.large_string()))
            roles = batch.column("role").to_pylist()
            named = ["" if r in ROLES else _name(r) + "\n" for r in roles]
            name_ids, name_counts = encode.encode(pa.array(named, pa.large_string()))
            n = len(counts)
            # Segments of each turn: marker, role name, text, end.
            sizes = np.stack([np.ones(n, np.int64), name_counts, counts, np.ones(n, np.int64)], axis=1)
            ends = np.cumsum(sizes)
            starts = (ends - sizes.ravel()).reshape(n, 4)
            ends = ends.reshape(n, 4)
            out = np.zeros(sizes.sum(), "<u4")
            out[starts[:, 0]] = [marker_ids[ROLES.get(r, OTHER_ROLE)] for r in roles]
            out[starts[:, 3]] = marker_ids[END]
            change = np.zeros(len(out) + 1, np.int8)
            for k, content in ((1, name_ids), (2, ids)):
                inside = np.zeros(len(out) + 1, np.int64)
                np.add.at(inside, starts[:, k], 1)
                np.add.at(inside, ends[:, k], -1)
                out[np.cumsum(inside)[:-1] > 0] = content
            learnt = np.array([r == "assistant" for r in roles])
            np.add.at(change, starts[learnt, 2], 1)
            np.add.at(change, ends[learnt, 2], -1)
            mask = np.cumsum(change[:-1]).astype(np.uint8)
            positions = []
            for conv in batch.column("conv_id").to_pylist():
                position = position + 1 if conv == last else 0
                last = conv
                positions.append(position)
            spans = list(zip(starts[:, 0], ends[:, 3], strict=True))
            yield pa.record_batch([batch.column("conv_id"), pa.array(positions, pa.int64()),
                                   pa.array([out[a:b].tobytes() for a, b in spans], pa.binary()),
                                   pa.array([mask[a:b].tobytes() for a, b in spans], pa.binary())],
                                  ["conv_id", "position", "ids", "loss_mask"])

    return ordered.mapInArrow(run, f"conv_id {kind}, position long, ids binary, loss_mask binary")


def _render(ids: np.ndarray, decode, markers: dict[int, str]) -> str:
    """The text of ids with reserved ones among them."""
    first = min(markers)
    out, at = [], 0
    for k in [*np.flatnonzero(ids >= first).tolist(), len(ids)]:
        out.append(decode(ids[at:k].tolist(), skip_special_tokens=False) if k > at else "")
        out.append(markers[int(ids[k])] if k < len(ids) else "")
        at = k + 1
    return "".join(out)


_TURN = re.compile("(" + "|".join(map(re.escape, [*ROLES.values(), OTHER_ROLE])) + r")(.*?)" + re.escape(END), re.S)


def summarise(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Reads formatted conversations back, from ids and masks alone.

    Per conversation: n_turns; turns_sha256 of role, line break, text, line
    break for each turn; loss_chars and loss_sha256 of all text under the
    mask, unescaped; formatted_chars of the formatted text. Digests run along
    as the turns pass, so no conversation is held whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names_of = {v: k for k, v in ROLES.items()}

    def turns(batches) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss_mask")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer).tokenizer
        markers = _markers(tokens.get_vocab_size())

        def summaries():
            for conv, rows in groupby(turns(batches), itemgetter(0)):
                n = loss_chars = chars = 0
                whole, learnt = hashlib.sha256(), hashlib.sha256()
                for _, ids, mask in rows:
                    ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8).astype(bool)
                    text = _render(ids, tokens.decode, markers)
                    marker, content = _TURN.fullmatch(text).groups()
                    role = names_of.get(marker)
                    if role is None:
                        name, _, content = content.partition("\n")
                        role = _role(name)
                    whole.update(f"{role}\n{unescape(content)}\n".encode())
                    under = unescape(_render(ids[mask], tokens.decode, markers)) if mask.any() else ""
                    learnt.update(under.encode())
                    n, loss_chars, chars = n + 1, loss_chars + len(under), chars + len(text)
                yield conv, n, whole.hexdigest(), loss_chars, learnt.hexdigest(), chars

        for some in batched(summaries(), 1000):
            convs, *columns = zip(*some, strict=True)
            yield pa.record_batch([pa.array(convs, id_type), *map(pa.array, columns)],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                   "formatted_chars"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(formatted.schema["conv_id"].dataType)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
