"""Near-duplicate embeddings by NN-descent, as DataFrame jobs.

A neighbour graph starts from vectors that are close in the order of random
projections, within cells whose number grows with the vectors. Each round then compares the neighbours of each vector with each
other, as neighbours of neighbours are likely neighbours, and keeps each
vector's best. A list full of links (pairs at or above the threshold) is
saturated and may double each round. An audit compares vectors with all others
until it has seen enough that have links. Each of them counts alike, however
many links it has; while too large a share of their true links is missing, more
rounds follow with new projections. Where links are too rare for that, a second
search that knows nothing of the first, by projections of its own, must also
meet nearly only links that the first has found. If no audit passes, all vectors
of a label are compared in blocks, which takes time with the square of their number.

Links are then counted within each component in blocks of bounded size, and
only counts leave the tasks. Equal vectors are one node throughout, so copies
cost nothing.

Defined results: only vectors with equal, non-null labels and equal lengths
are compared, in double precision. Nodes are 64-bit hashes of label and vector. Vectors that are null, zero or hold null or
non-finite components link with nothing, nor do rows without an id. Rows that
repeat an id are one vector each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.files import stored
from ledgerline.llm.graph import components

NEIGHBOURS = 10
PROJECTIONS = 6
ROUNDS = 2       # before each audit
MOST_AUDITS = 5
AUDITED = 1024   # vectors in an audit's first draw, picked by a hash; each further draw triples all before it
MOST_AUDITED = 16_384
LINKED = 200     # vectors with links that an audit must see to be enough, unless it has drawn all vectors
LEAST_RECALL = 0.98
_CELL = 64       # vectors of a label in a cell of a projection, on average at most
_NEAR = 8        # places in a projection's order that are compared
_BLOCK = 512     # vectors of a component that are compared with as many others at once
_WIDE = 2048     # the same for vectors of a label


def _unit(column: pa.Array) -> np.ndarray:
    """The rows' vectors, all of one length, scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns, strict=True))
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i] != rows[i - 1]), len(rows)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and rows[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = rows[a]
    if held:
        yield pa.Table.from_batches(held)


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    """Pairs in both directions."""
    return pa.record_batch([pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a])),
                            pa.array(np.concatenate([cosine, cosine]))], ["node", "other", "cosine"])


def _per_kind(vectors: DataFrame, name: str, number: Column) -> DataFrame:
    """The vectors with a number made from the count n of vectors of their label and length; 0 for up to _CELL."""
    counts = vectors.groupBy("label", "size").agg(F.count("*").alias("n")).where(F.col("n") > _CELL)
    return vectors.join(F.broadcast(counts.select("label", "size", number.cast("int").alias(name))),
                        ["label", "size"], "left").withColumn(name, F.coalesce(name, F.lit(0)))


def _projected(vectors: DataFrame, seed: int) -> DataFrame:
    """Pairs of vectors that are close in the order of random projections."""
    def project(batches):
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                rows = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                x, bits = _unit(rows.column("vector")), rows.column("bits").to_numpy().astype(np.int64)
                rows, most = rows.select(["node", "label", "size", "vector"]), int(bits.max())
                for turn in range(PROJECTIONS):
                    # Row by row, so that the first directions are the same for any number of them.
                    y = x @ np.random.default_rng([seed, size, turn]).standard_normal((1 + most, size)).T
                    code = (y[:, 1:] > 0) @ (1 << np.arange(most)) & ((1 << bits) - 1)
                    yield pa.record_batch([*rows.columns, pa.array(np.full(len(x), turn)), pa.array(code),
                                           pa.array(y[:, 0])], [*rows.schema.names, "turn", "code", "place"])

    def compare(batches):
        for rows in _groups(batches, ["label", "size", "turn"]):
            for some in rows.combine_chunks().to_batches(max_chunksize=10_000):
                x, nodes = _unit(some.column("vector")), some.column("node").to_numpy()
                for k in range(1, min(_NEAR, len(x) - 1) + 1):
                    yield _pairs(nodes[:-k], nodes[k:], np.einsum("ij,ij->i", x[:-k], x[k:]))

    kind = vectors.schema["vector"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    order = ["label", "size", "turn", "code", "place"]
    celled = _per_kind(vectors, "bits", F.ceil(F.log2(F.col("n") / _CELL)))
    placed = stored(celled.select("node", "label", "size", "vector", "bits").mapInArrow(
        project, f"node long, label {label}, size int, vector {kind}, turn long, code long, place double"), "projected")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "node long, other long, cosine double")


def _best(pairs: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Each vector's best neighbours; lists full of links hold twice as many with each turn."""
    unique = pairs.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    ranked = unique.withColumn("rank", F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "other")))
    return ranked.where((F.col("rank") <= NEIGHBOURS) | (
        (F.col("cosine") >= threshold) & (F.col("rank") <= NEIGHBOURS << turn))).drop("rank")


def _joined(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compares the neighbours of each vector with each other."""
    worst = lists.groupBy("node").agg(F.min("cosine").alias("worst"))
    rows = (lists.select("node", "other").join(
        vectors.join(worst, "node").select(F.col("node").alias("other"), "vector", "worst"), "other")
        .repartition("node").sortWithinPartitions("node"))

    def compare(batches):
        for some in _groups(batches, ["node"]):
            some = some.combine_chunks()
            x, nodes = _unit(some["vector"].combine_chunks()), some["other"].to_numpy()
            worst = some["worst"].to_numpy()
            a, b = np.triu_indices(len(x), 1)
            cosine = (x @ x.T)[a, b]
            better = cosine > np.minimum(worst[a], worst[b])
            yield _pairs(nodes[a[better]], nodes[b[better]], cosine[better])

    return rows.mapInArrow(compare, "node long, other long, cosine double")


def _rows_by_kind(table: pa.RecordBatch | pa.Table) -> dict[tuple, np.ndarray]:
    """The places of the rows of each label and length."""
    places: dict[tuple, list[int]] = {}
    for i, key in enumerate(zip(table["label"].to_pylist(), table["size"].to_pylist(), strict=True)):
        places.setdefault(key, []).append(i)
    return {key: np.array(rows) for key, rows in places.items()}


def _shares(placed: DataFrame, asked: pa.Table, threshold: float) -> list[float]:
    """For each asked vector that has links, the share of them within its component."""
    groups = {key: (rows, asked["node"].to_numpy()[rows], asked["component"].to_numpy()[rows],
                    _unit(asked["vector"].take(rows).combine_chunks()))
              for key, rows in _rows_by_kind(asked).items()}
    count = len(asked)

    def compare(batches):
        links, found = np.zeros(count, np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for key, rows in _rows_by_kind(batch).items():
                if key not in groups:
                    continue
                at, nodes, own, x = groups[key]
                some = batch.take(pa.array(rows))
                y, others, theirs = _unit(some["vector"]), some["node"].to_numpy(), some["component"].to_numpy()
                for k in range(0, len(at), _BLOCK):
                    part = slice(k, k + _BLOCK)
                    a, b = np.nonzero(x[part] @ y.T >= threshold)
                    other = nodes[part][a] != others[b]
                    a, b = a[other], b[other]
                    links[at[part]] += np.bincount(a, minlength=len(at[part]))
                    found[at[part]] += np.bincount(a[own[part][a] == theirs[b]], minlength=len(at[part]))
        seen = np.flatnonzero(links)
        yield pa.record_batch([pa.array(seen), pa.array(links[seen]), pa.array(found[seen])], ["at", "links", "found"])

    sums = placed.mapInArrow(compare, "at long, links long, found long").groupBy("at").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found"))
    return [row["found"] / row["links"] for row in sums.collect()]


def _recall(vectors: DataFrame, known: DataFrame, threshold: float, seed: int = 0) -> float:
    """The share of a vector's true links that lie within its component, averaged over audited vectors with links.

    If fewer than LINKED of them were seen, it is at most the share that a second search gives.
    """
    placed = vectors.join(known, "node", "left").select(
        "node", "label", "size", "vector", F.coalesce("component", "node").alias("component"))
    shares: list[float] = []
    drawn, wanted = 0, AUDITED
    while drawn < MOST_AUDITED:
        asked = placed.orderBy(F.xxhash64("node"), "node").offset(drawn).limit(wanted).toArrow()
        if len(asked):
            shares += _shares(placed, asked, threshold)
        if len(shares) >= LINKED or len(asked) < wanted:
            return float(np.mean(shares)) if shares else 1.0
        drawn += wanted
        wanted = 3 * drawn
    return min(float(np.mean(shares)) if shares else 1.0, _met_again(vectors, known, threshold, seed))


def _met_again(vectors: DataFrame, known: DataFrame, threshold: float, seed: int) -> float:
    """The share of a vector's links met by new projections that lie within its component, averaged over vectors."""
    links = _projected(vectors, MOST_AUDITS + seed).where(F.col("cosine") >= threshold).select("node", "other").distinct()
    other = known.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
    within = F.coalesce(F.col("component") == F.col("theirs"), F.lit(False)).cast("int")
    shares = links.join(known, "node", "left").join(other, "other", "left").groupBy("node").agg(
        F.avg(within).alias("share"))
    mean = shares.agg(F.avg("share")).first()[0]
    return 1.0 if mean is None else mean


def _missed(vectors: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """All pairs of components (a, b) with a link between them, by comparing all vectors of a label."""
    placed = _per_kind(vectors, "last", F.floor((F.col("n") - 1) / _WIDE)).join(known, "node", "left")
    own = F.pmod(F.xxhash64("node"), F.col("last") + 1).cast("int")
    spread = (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
              .select("label", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own",
                      F.coalesce("component", "node").alias("component"), "vector")
              .repartition("label", "size", "a", "b").sortWithinPartitions("label", "size", "a", "b"))

    def compare(batches):
        for rows in _groups(batches, ["label", "size", "a", "b"]):
            x, own = _unit(rows["vector"].combine_chunks()), rows["own"].to_numpy()
            component = rows["component"].to_numpy()
            left, right = np.flatnonzero(own == rows["a"][0].as_py()), np.flatnonzero(own == rows["b"][0].as_py())
            for k in range(0, len(left), _BLOCK):
                some = left[k:k + _BLOCK]
                i, j = np.nonzero((x[some] @ x[right].T >= threshold) & (component[some][:, None] != component[right]))
                pairs = np.unique(np.stack([component[some[i]], component[right[j]]]), axis=1)
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return spread.mapInArrow(compare, "a long, b long").distinct()


def _counted(members: DataFrame, threshold: float) -> DataFrame:
    """Each node's links within its component: node and n, which counts equal vectors of others."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = (members.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own",
                      "node", "copies", "vector")
              .repartition("component", "a", "b").sortWithinPartitions("component", "a", "b"))

    def count(batches):
        for rows in _groups(batches, ["component", "a", "b"]):
            x, own = _unit(rows["vector"].combine_chunks()), rows["own"].to_numpy()
            nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            a, b = rows["a"][0].as_py(), rows["b"][0].as_py()
            left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
            link = x[left] @ x[right].T >= threshold
            link &= nodes[left][:, None] != nodes[right]
            yield pa.record_batch([pa.array(nodes[left]), pa.array(link @ copies[right])], ["node", "n"])
            if a != b:
                yield pa.record_batch([pa.array(nodes[right]), pa.array(copies[left] @ link)], ["node", "n"])

    return spread.mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def near_duplicates(rows: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Per vector: vec_id, n_links, component_id (the smallest vec_id that links lead to) and kept."""
    rows = rows.select(rows[vec_id].alias("vec_id"), rows[vector].alias("vector"), rows[label].alias("label"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    vectors = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("first"),
        F.count("*").alias("copies")).withColumn("size", F.size("vector")), "vectors")
    lists = links = known = None
    for audit in range(MOST_AUDITS):
        pairs = _projected(vectors, audit)
        for turn in range(ROUNDS):
            pairs = stored(pairs if lists is None else pairs.unionByName(lists), "pairs")
            found = pairs.where((F.col("cosine") >= threshold) & (F.col("node") > F.col("other"))).select(
                F.col("node").alias("a"), F.col("other").alias("b")).distinct()
            links = found if links is None else links.unionByName(found)
            lists = stored(_best(pairs, threshold, audit + turn), "neighbours")
            pairs = _joined(lists, vectors)
        last = stored(pairs.where((F.col("cosine") >= threshold) & (F.col("node") > F.col("other"))).select(
            F.col("node").alias("a"), F.col("other").alias("b")).distinct(), "links")
        links = links.unionByName(last)
        known = components(links)
        if _recall(vectors, known, threshold, audit) >= LEAST_RECALL:
            break
    else:
        known = components(links.unionByName(_missed(vectors, known, threshold)))
    members = stored(vectors.join(known, "node"), "members")
    facts = (vectors.select("node", "first", "copies").join(known, "node", "left")
             .join(_counted(members, threshold), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = facts.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = facts.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
