"""Token-id shards stored as wavelet matrices.

A shard keeps its ids as bit planes from the highest bit to the lowest. Below
each plane, the ids with a 0 there come first, then those with a 1, each in
order. With counts of ones for every 512 bits, one file gives any token,
counts of an id before a position, and all places of an id, and needs little
more room than the ids' own bits.

File: the length of the header (4 bytes, little-endian), the header (JSON,
zstd-compressed), then for each plane its bits and its counts. The header also
holds the documents and their ends.

Defined results: documents lie in ascending order of their ids, null first;
rows with equal ids are ordered by their text's hash. A null or empty text is its end id
alone. An empty table gives no files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyarrow import fs

from ledgerline.llm.files import file_folder, new_file, stored
from ledgerline.llm.text import CHUNK_BYTES, chunks
from ledgerline.llm.tokens import encoding

#: A task closes its shard at this many ids, so memory doesn't grow with the partition.
SHARD_TOKENS = 8_000_000
_BLOCK = 512


class WaveletMatrix:
    """Ids with access, counts and places from bit planes."""

    def __init__(self, size: int, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.size = size
        self.planes = planes  # packed bits, ones before each block
        self.zeros = [size - int(counts[-1]) for _, counts in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = []
        for bit in range(width - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1)
            planes.append((packed, np.append(0, np.cumsum(counts)).astype("<u4")))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _ones(self, level: int, before: np.ndarray) -> np.ndarray:
        """Ones in a plane before each position."""
        packed, counts = self.planes[level]
        block, rest = before // _BLOCK, before % _BLOCK
        words = np.append(packed.view(np.uint64), np.zeros(_BLOCK // 64, np.uint64))
        out = counts[block].astype(np.int64)
        for k in range(_BLOCK // 64):
            n = np.clip(rest - 64 * k, 0, 64)
            mask = np.where(n == 64, ~np.uint64(0), (np.uint64(1) << (n % 64).astype(np.uint64)) - np.uint64(1))
            out += np.bitwise_count(words[block * (_BLOCK // 64) + k] & mask)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.uint32)
        for level, (packed, _) in enumerate(self.planes):
            bit = packed[at // 8] >> (at % 8).astype(np.uint8) & 1
            ones = self._ones(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, value: int, before: int) -> tuple[int, int]:
        """The bottom positions of a value's occurrences before a position."""
        if value >> len(self.planes):
            return 0, 0
        low, high = 0, before
        for level in range(len(self.planes)):
            ones = self._ones(level, np.array([low, high]))
            bit = value >> (len(self.planes) - 1 - level) & 1
            low, high = ones + self.zeros[level] if bit else (low - ones[0], high - ones[1])
        return int(low), int(high)

    def count(self, value: int, before: int | None = None) -> int:
        """How often the id occurs before a position, by default in all."""
        low, high = self._range(value, self.size if before is None else before)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """All positions of the id, ascending."""
        at = np.arange(*self._range(value, self.size))
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] * bit)
        return at

    def _select(self, level: int, bit: int, k: np.ndarray) -> np.ndarray:
        """The position of each k-th (from 0) one or zero of a plane."""
        packed, counts = self.planes[level]
        ones = counts.astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * _BLOCK - ones
        block = np.searchsorted(before, k, "right") - 1
        out = np.empty(len(k), np.int64)
        rows = packed.reshape(-1, _BLOCK // 8)
        for some in np.array_split(np.arange(len(k)), len(k) // 10_000 + 1):
            bits = np.unpackbits(rows[block[some]], axis=1, bitorder="little") == bit
            nth = np.cumsum(bits, axis=1) == (k[some] - before[block[some]] + 1)[:, None]
            out[some] = block[some] * _BLOCK + nth.argmax(axis=1)
        return out

    def all(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level][0], count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def _write(out, docs: list, ends: list[int], matrix: WaveletMatrix) -> None:
    header = zstandard.compress(json.dumps(
        {"size": matrix.size, "planes": len(matrix.planes), "docs": docs, "ends": ends}).encode())
    out.write(len(header).to_bytes(4, "little"))
    out.write(header)
    for packed, counts in matrix.planes:
        out.write(packed.tobytes())
        out.write(counts.tobytes())


def read_shard(address: str) -> tuple[list, np.ndarray, WaveletMatrix]:
    """The documents of a shard, the ends of their ids in it, and the ids."""
    system, path = fs.FileSystem.from_uri(address)
    with system.open_input_stream(path, compression=None) as file:
        header = json.loads(zstandard.decompress(file.read(int.from_bytes(file.read(4), "little"))))
        blocks = -(-header["size"] // _BLOCK)
        planes = [(np.frombuffer(file.read(blocks * _BLOCK // 8), np.uint8),
                   np.frombuffer(file.read(4 * (blocks + 1)), "<u4")) for _ in range(header["planes"])]
    return header["docs"], np.array(header["ends"], np.int64), WaveletMatrix(header["size"], planes)


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes the documents into shard files in ascending order of doc_id.

    Returns the list of shards: path, part and shard (their order), n_docs and
    n_tokens, start (ids in all shards before). Ids of documents are whole
    numbers or strings.
    """
    folder = file_folder(docs.sparkSession, "token-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding(tokenizer, special=True) as encoder:
            yield from written(batches, encoder.encode)

    def written(batches: Iterator[pa.RecordBatch], encode) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        names, sizes, held, shard = [], [], [], 0

        def close():
            address, system, path = new_file(folder, ".wavelet")
            with system.open_output_stream(path, compression=None) as out:
                _write(out, names, np.cumsum(sizes).tolist(), WaveletMatrix.build(np.concatenate(held)))
            return pa.record_batch([[address], [part], [shard], [len(names)], [sum(sizes)]],
                                   ["path", "part", "shard", "n_docs", "n_tokens"])

        for batch, texts in chunks(batches, max_bytes=min(CHUNK_BYTES, shard_tokens)):
            ids, counts = encode(texts)
            ends = np.cumsum(counts)
            held.append(np.insert(ids, ends, end_id).astype(np.uint32))
            names += batch.column("doc_id").to_pylist()
            sizes += (counts + 1).tolist()
            if sum(map(len, held)) >= shard_tokens:
                yield close()
                names, sizes, held, shard = [], [], [], shard + 1
        if names:
            yield close()

    ordered = (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    shards = stored(ordered.mapInArrow(run, "path string, part long, shard long, n_docs long, n_tokens long"),
                    "token-shard-list")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(shards: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Reads the shards back: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit little-endian)."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string
    kind = to_arrow_type(_parse_datatype_string(id_type))

    def run(batches):
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs, ends, matrix = read_shard(path)
                ids, starts = matrix.all().astype("<u4"), np.append(0, ends[:-1])
                for at in range(0, len(docs), 1000):
                    some = slice(at, at + 1000)
                    yield pa.record_batch([
                        pa.array(docs[some], kind), pa.array(starts[some] + before), pa.array((ends - starts)[some]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some], strict=True)],
                                 pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    spread = shards.select("path", "start").repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")
