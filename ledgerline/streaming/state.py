"""Per-key state functions for ``applyInPandasWithState``.

A key's rows arrive in one call per micro-batch, possibly unsorted; each
function sorts them by the order column and ignores rows at or before the
order value already stored, so a replayed record cannot change the state
twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

WORD_STATE = "count long"
WORD_OUTPUT = "partition int, offset long, position int, word string, count long"
VOTE_STATE = "last_offset long, colour string"
VOTE_OUTPUT = "colour string, delta long"
#: Rows of a result that are built at a time.
ROWS_AT_ONCE = 100_000


def word_updates(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Each token of a word in arrival order with the word's count after it."""
    (count,) = state.get if state.exists else (0,)
    # A frequent word has many rows: only their places are held, and results leave in parts.
    order = ["timestamp", "partition", "offset", "position"]
    rows = pd.concat([b[order] for b in batches]).sort_values(order)
    state.update((count + len(rows),))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = rows.iloc[start:start + ROWS_AT_ONCE]
        first = count + start + 1
        yield pd.DataFrame({"partition": part["partition"].to_numpy(dtype="int32"),
                            "offset": part["offset"].to_numpy(dtype="int64"),
                            "position": part["position"].to_numpy(dtype="int32"),
                            "word": [key[0]] * len(part),
                            "count": pd.RangeIndex(first, first + len(part)).to_numpy(dtype="int64")})


def colour_moves(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """For each new vote of a user: -1 for the old colour, +1 for the new."""
    last_offset, colour = state.get if state.exists else (-1, None)
    rows = pd.concat(list(batches)).sort_values("offset")
    colours, deltas = [], []
    for offset, new in zip(rows["offset"], rows["colour"]):
        if offset <= last_offset:
            continue
        if colour is not None:
            colours.append(colour)
            deltas.append(-1)
        colours.append(new)
        deltas.append(1)
        colour, last_offset = new, int(offset)
    state.update((last_offset, colour))
    yield pd.DataFrame({"colour": colours, "delta": pd.Series(deltas, dtype="int64")})
