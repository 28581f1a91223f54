"""Exact similarity join of word n-gram sets by set relations.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join skips work by three relations between sets:

* Index lists by position. A set's shingles, in hash order, are cut into
  blocks at fixed positions of the hash range. Similar sets differ in at most
  k shingles, so with k + 1 blocks they have one block in common. The index
  has one list per block content; a set looks up its own blocks and skips all
  others, whatever single shingles it shares with them.
* Short lists first. Most similar sets share more than one block. By how many
  is known from a set's size, so each set leaves that many of its longest
  lists. A line that many documents have in common makes no long lists.
* Answers from a similar set. Each list has a leading set, the one that shares
  most blocks with others, and its members are compared with that first. A
  member linked with the leader takes over the leader's answer: its component. Only members outside the leader's component
  are compared with the rest of the list, and only once if they meet in many
  lists with the same leader.

Equal sets are one node throughout, so copies cost nothing. A parity sketch
gives a lower bound of the difference of two sets. One of 256 bits rules out
most pairs of small sets inside the join, and one with a bit or more for each
shingle those of large sets; the others are compared shingle by shingle. All
links between different sets count; none is left out.

Shingles are compared by 64-bit hashes, and sets by a 64-bit hash of all of
theirs. Defined results: a null or empty text has an empty set and is linked
with nothing. Rows with equal ids and texts are equal nodes.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.files import stored
from ledgerline.llm.graph import components
from ledgerline.llm.text import chunks, codes, hashes, mix, words

#: Rows of 8 bytes up to which a list of documents goes to every task instead of being joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Text that a task takes apart at a time; several times as much memory is in use meanwhile.
CHUNK_BYTES = 1_000_000
_SKETCH = ["s0", "s1", "s2", "s3"]


def shingle_sets(texts: pa.LargeStringArray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found, counts = words(texts)
    h = hashes(found.dictionary)[codes(found)]
    whole = h
    for k in range(1, size):
        whole = mix(whole[:-1] * np.uint64(3) + h[k:]) if len(whole) > 1 else whole[:0]
    out, end = [], 0
    for n in counts.tolist():
        start, end = end, end + n
        if n >= size:
            out.append(np.unique(whole[start:end - size + 1]))
        elif n:
            out.append(mix(np.array([hash(tuple(h[start:end].tolist())) & (1 << 64) - 1], np.uint64)))
        else:
            out.append(h[:0])
    return out


class Classes:
    """Classes of set sizes, each with its number of blocks.

    A set of n shingles and a larger similar one differ in at most
    n * (100 - percent) / percent shingles, and the larger one's size is in
    the same class or the next.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.largest: list[int] = []
        self.blocks: list[tuple[int, int]] = []  # their number, and how many may be empty without being listed
        k = smallest = 0
        while not self.largest or self.largest[-1] < 1 << 40:
            # The largest n with n * (100 - percent) // percent == k.
            largest = ((k + 1) * percent - 1) // (100 - percent)
            if self.largest and largest * percent < self.largest[-1] * 100:
                k += 1
                continue
            empty = k * math.exp(-smallest / (k + 1))
            spare = int(empty + 3 * math.sqrt(empty) + 0.5)
            self.largest.append(largest)
            self.blocks.append((k + 1 + spare, spare))
            smallest = largest + 1
            k = max(k + 1, int(k * (100 / percent) ** 2))

    def of(self, size: int) -> Iterator[int]:
        """The class of a size and the one below, if similar sets can be in it."""
        own = bisect.bisect_left(self.largest, size)
        yield own
        if own and size * self.percent <= self.largest[own - 1] * 100:
            yield own - 1


def _edges(shingles: np.ndarray, blocks: int) -> np.ndarray:
    """The places in a set where its blocks start and end."""
    inner = np.searchsorted(shingles, np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks))
    return np.concatenate([[0], inner, [len(shingles)]])


def signatures(shingles: np.ndarray, classes: Classes) -> np.ndarray:
    """The block contents under which a set is listed; the last bit tells classes of odd number."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    out = []
    for k in classes.of(len(shingles)) if len(shingles) else ():
        blocks, spare = classes.blocks[k]
        if blocks == 1:
            continue  # only equal sets are similar
        edges = _edges(shingles, blocks)
        signature = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(k << 32)))
        signature = signature & ~np.uint64(1) | np.uint64(k & 1)
        filled = edges[1:] > edges[:-1]
        # Similar sets share more than `spare` blocks. If all of those are empty, both sets list their empty blocks.
        out.append(signature if blocks - filled.sum() > spare else signature[filled])
    return np.concatenate(out) if out else shingles[:0]


def surplus(shingles: np.ndarray, classes: Classes) -> tuple[int, int]:
    """How many lists beyond one a set shares at least with each similar set, in its class of even and of odd number."""
    out = [0, 0]
    for k in classes.of(len(shingles)) if len(shingles) else ():
        blocks, spare = classes.blocks[k]
        if blocks > 1:
            edges = _edges(shingles, blocks)
            empty = int((edges[1:] == edges[:-1]).sum())
            apart = min(blocks - 1 - spare, len(shingles) * (100 - classes.percent) // classes.percent)
            out[k & 1] = blocks - apart - min(empty, spare) - 1
    return out[0], out[1]


def _node(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    whole = mix(np.sum(mix(shingles + np.uint64(1)), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
    return int(whole.view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles by their last bits, packed: a power of two, 256 or more, and one a shingle."""
    size = 1 << max(8, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(bool))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The same set's sketch of fewer bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles at least are in one of two sketched sets only."""
    size = min(len(a), len(b))
    return int(np.bitwise_count((folded(a, size) ^ folded(b, size)).view(np.uint64)).sum())


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow the sets a and b to be similar."""
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    return sizes & (apart * (100 + percent) <= total * (100 - percent))


def _near(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sketches allow the sets to be similar."""
    def run(batches):
        for batch in batches:
            total = (batch.column("na").to_numpy() + batch.column("nb").to_numpy()) * (100 - percent)
            apart = [least_difference(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                     for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) * (100 + percent) <= total))

    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("sketch").alias("x")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("sketch").alias("y")), "b")
            .mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - common
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .where(common * 100 >= union * percent).select("a", "b"))


def _groups(members: DataFrame) -> DataFrame:
    """Sets to compare with each other: group, node, component and outside.

    members has signature, leader, node, component and outside (of the
    leader's component). A group is a list with sets outside. Large sets that
    are nearly similar meet in hundreds of lists with the same leader; where it
    takes fewer comparisons, all lists of a leader are one group.
    """
    outside = F.sum(F.col("outside").cast("long"))
    lists = members.groupBy("signature", "leader").agg(outside.alias("out"), F.count("*").alias("size")).where("out > 0")
    apart = lists.groupBy("leader").agg(F.sum(F.col("out") * F.col("size")).alias("apart"))
    open_lists = members.join(lists.select("signature"), "signature")
    together = (open_lists.select("leader", "node", "outside").distinct().groupBy("leader")
                .agg((outside * F.count("*")).alias("together")))
    merged = apart.join(together, "leader").select("leader", (F.col("together") < F.col("apart")).alias("merged"))
    return open_lists.join(merged, "leader").select(
        F.when(F.col("merged"), F.col("leader")).otherwise(F.col("signature")).alias("group"),
        "node", "component", "outside").distinct()


def _links(docs: DataFrame, nodes: DataFrame, lists: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between nodes that connect exactly those that all links connect."""
    same = Window.partitionBy("signature")
    shared = stored(lists.withColumn("leader", F.min("node").over(same)).withColumn("last", F.max("node").over(same))
                    .where("leader <> last").select("signature", "node").distinct(), "shared-lists")
    # The set that most others share blocks with leads: in a group of edited copies, the one they were made from.
    sizes = shared.groupBy("signature").agg(F.count("*").alias("size"))
    known_to = shared.join(sizes, "signature").groupBy("node").agg(F.sum("size").alias("size"))
    # Similar sets share so many lists that each can leave its longest ones, such as those of a common line.
    longest = Window.partitionBy("node", F.col("signature").bitwiseAND(1)).orderBy(F.desc("size"), "signature")
    left = F.when(F.col("signature").bitwiseAND(1) == 0, F.col("even")).otherwise(F.col("odd"))
    shared = (shared.join(sizes, "signature").join(nodes.select("node", "even", "odd"), "node")
              .withColumn("place", F.row_number().over(longest)).where(F.col("place") > left)
              .select("signature", "node"))
    shared = stored(shared, "short-lists")
    leaders = shared.join(known_to, "node").groupBy("signature").agg(
        F.max(F.struct("size", "node")).alias("leader")).select("signature", "leader.node")
    shared = stored(shared.join(leaders.withColumnRenamed("node", "leader"), "signature"), "led-lists")
    facts = nodes.select("node", F.struct("n", *_SKETCH).alias("fact"))

    def with_facts(pairs: DataFrame) -> DataFrame:
        return (pairs.join(facts.withColumnsRenamed({"node": "a", "fact": "fa"}), "a")
                .join(facts.withColumnsRenamed({"node": "b", "fact": "fb"}), "b"))

    first = with_facts(shared.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
                       .distinct()).where(_alike("fa", "fb", percent)).select("a", "b")
    first = stored(first, "pairs")
    near = stored(_near(first, nodes, percent), "near-pairs")

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("key")

        def run(batches):
            for _, some in chunks(batches, max_bytes=CHUNK_BYTES):
                sets = shingle_sets(some, words)
                yield pa.record_batch([pa.array([_node(s) for s in sets], pa.int64()),
                                       pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                      ["node", "shingles"])

        chosen = docs.join(wanted, "key", "left_semi").select("text")
        return stored(chosen.mapInArrow(run, "node long, shingles array<long>"), "sets").dropDuplicates(["node"])

    links = stored(_verified(near, sets_of(near), percent), "links")
    known = components(links)
    members = (shared.join(known, "node", "left")
               .select("signature", "node", "leader", F.coalesce("component", "node").alias("component")))
    members = members.join(known.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader",
                           "left").withColumn("outside", F.col("component") != F.coalesce("main", "leader")).drop("main")
    members = stored(_groups(stored(members, "members")).join(facts, "node"), "groups")
    left = members.where("outside").select("group", F.col("node").alias("a"), F.col("component").alias("ca"),
                                           F.col("fact").alias("fa"))
    right = members.select("group", F.col("node").alias("b"), F.col("component").alias("cb"), "outside",
                           F.col("fact").alias("fb"))
    rest = (left.join(right, "group").where("ca <> cb and (not outside or a < b)")
            .where(_alike("fa", "fb", percent)).select("a", "b").distinct())
    # The leader's pairs have been compared already.
    rest = rest.join(first.unionByName(first.select(F.col("b").alias("a"), F.col("a").alias("b"))), ["a", "b"],
                     "left_anti")
    rest = stored(_near(rest, nodes, percent), "pairs")
    if rest.isEmpty():
        return links
    return links.unionByName(_verified(rest, sets_of(rest), percent))


def _membership(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of docs (doc_id, text, key): doc_id, key, n_shingles, component_id and first (its component's first key)."""
    kind, classes = docs.schema["doc_id"].dataType.simpleString(), Classes(percent)

    def describe(batches):
        for rows, some in chunks(batches, max_bytes=CHUNK_BYTES):
            sets = shingle_sets(some, words)
            sketches = [parity_sketch(s) for s in sets]
            short = np.stack([folded(s, 32) for s in sketches]).view(np.int64)
            even, odd = zip(*(surplus(s, classes) for s in sets), strict=True)
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) for s in sets], pa.int64()), *(pa.array(short[:, k]) for k in range(4)),
                 pa.array([s.tobytes() for s in sketches], pa.binary()), pa.array(even, pa.int32()),
                 pa.array(odd, pa.int32())],
                ["doc_id", "key", "n", "node", *_SKETCH, "sketch", "even", "odd"])

    def index(batches):
        for _, some in chunks(batches, max_bytes=CHUNK_BYTES):
            sets = shingle_sets(some, words)
            lists = [signatures(s, classes).view(np.int64) for s in sets]
            nodes = np.repeat(np.array([_node(s) for s in sets], np.int64), [len(x) for x in lists])
            yield pa.record_batch([pa.array(nodes), pa.array(np.concatenate(lists))], ["node", "signature"])

    every = stored(docs.mapInArrow(
        describe, f"doc_id {kind}, key long, n long, node long, {', '.join(f'{s} long' for s in _SKETCH)}, "
                  "sketch binary, even int, odd int"),
        "shingled")
    nodes = stored(every.where("n > 0").groupBy("node", "n", *_SKETCH, "sketch", "even", "odd").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
        .withColumn("key", F.col("first.key")), "nodes")
    # The lists' entries outnumber the documents by far: they are made anew rather than stored and read.
    lists = docs.select("text").mapInArrow(index, "node long, signature long")
    known = components(_links(docs, nodes, lists, words, percent))
    # A component goes by the smallest id among its nodes.
    named = nodes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    named = named.select("node", "component").join(smallest, "component").select("node", "component_id", "first.key")
    rows = every.select("doc_id", "key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return rows.join(named.withColumnRenamed("key", "first"), "node", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("first", "key").alias("first"))


def components_of_similar(docs: DataFrame, words: int, percent: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    text = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(docs[doc_id].alias("doc_id"), text.alias("text"), F.xxhash64(docs[doc_id], text).alias("key"))
    return _membership(keyed, words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The documents, with all their columns, without those linked with one of a smaller id; repeated rows stay once."""
    content = F.coalesce(docs[text], F.lit(""))
    key = F.xxhash64(docs[doc_id], content)
    found = _membership(docs.select(docs[doc_id].alias("doc_id"), content.alias("text"), key.alias("key")), words, percent)
    # Most documents stay, so the join goes by the few that don't or that are repeated.
    special = stored(found.groupBy(F.col("key").alias("_key"), "first").agg(F.count("*").alias("rows"))
                     .where("_key <> first or rows > 1"), "not-single")
    repeated = special.where("_key = first").select("_key")
    special = special.select("_key")
    if special.count() <= BROADCAST_ROWS:
        special, repeated = F.broadcast(special), F.broadcast(repeated)
    keyed = docs.withColumn("_key", key)
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(special, "_key", "left_anti").unionByName(once).drop("_key")
