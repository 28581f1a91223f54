"""Keyed tables on plain Parquet, written by upsert.

A keyed table is a folder of immutable data versions plus a commit log.
Each upsert writes only the partitions it touches into a new version
folder, then appends one commit record naming, for every partition, the
version that holds it. Readers follow the latest commit, so a version is
published only after it is complete, and a failed write leaves nothing
visible. Commit records also list applied batch ids, so replaying a batch
changes nothing. One writer per table is assumed.
"""

from __future__ import annotations

import glob
import json
import os
import shutil
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

_ALL = "__all__"
# How Spark names the folder of a null partition value, and the characters
# it escapes in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


def partition_folder(value) -> str:
    """The folder name Spark gives a partition value."""
    if value is None:
        return NULL_PARTITION
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in str(value))
# Applied batch ids kept per commit: a replay concerns only recent batches.
KEEP_BATCH_IDS = 1000


@dataclass
class _State:
    version: int = 0
    schema: StructType | None = None
    partitions: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


class KeyedTable:
    """A Parquet table with key columns, optionally partitioned by one column
    (a string, date or integer column; its values name folders)."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by
        self._state: _State | None = None
        self._written: list[int] = []
        self._recent: list[set[int]] = []

    # -- commit log -------------------------------------------------------
    def _local_dir(self) -> str | None:
        """The commit folder as a driver-local path, when the table lives on
        the local file system; None otherwise (commits are then Spark writes)."""
        if self.path.startswith("file:"):
            return "/" + self.path.removeprefix("file:").lstrip("/") + "/_commits"
        local_master = self.spark.sparkContext.master.startswith("local")
        if self.path.startswith("/") and local_master:
            return self.path + "/_commits"
        return None

    def _load(self) -> _State:
        if self._state is not None:
            return self._state
        record = None
        local = self._local_dir()
        if local is not None:
            names = sorted(glob.glob(f"{local}/*.json"))
            if names:
                with open(names[-1]) as f:
                    record = json.load(f)
        else:
            try:
                rows = (self.spark.read.json(f"{self.path}/_commits")
                        .orderBy(F.desc("version")).limit(1).collect())
            except Exception as e:  # no commit yet
                if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                    raise
                rows = []
            record = rows[0].asDict() if rows else None
        state = _State()
        if record:
            state = _State(record["version"], StructType.fromJson(json.loads(record["schema"])),
                           json.loads(record["partitions"]), json.loads(record["batches"]))
        self._state = state
        return state

    def _commit(self, state: _State) -> None:
        """Publish a version: one commit record, written once and never changed."""
        record = {"version": state.version, "schema": state.schema.json(),
                  "partitions": json.dumps(state.partitions), "batches": json.dumps(state.batches)}
        local = self._local_dir()
        if local is not None:
            os.makedirs(local, exist_ok=True)
            final = f"{local}/{state.version:010d}.json"
            tmp = f"{local}/.{state.version:010d}.json.tmp"
            with open(tmp, "w") as f:
                json.dump(record, f)
            os.link(tmp, final)  # fails if another writer took this version
            os.unlink(tmp)
        else:
            (self.spark.createDataFrame([record]).coalesce(1).write.mode("errorifexists")
             .json(f"{self.path}/_commits/version={state.version:010d}"))
        self._state = state
        self._written.append(state.version)
        self._recent.append(set(state.partitions.values()))

    # -- reading ----------------------------------------------------------
    @property
    def version(self) -> int:
        return self._load().version

    def applied(self, batch_id: str) -> bool:
        return batch_id in self._load().batches

    def _paths(self, state: _State, only: list[str] | None = None) -> list[str]:
        parts = state.partitions if only is None else {
            p: v for p, v in state.partitions.items() if p in only}
        if self.partition_by is None:
            return [f"{self.path}/data/table_version={v}" for v in parts.values()]
        return [f"{self.path}/data/table_version={v}/{self.partition_by}={partition_folder(p)}"
                for p, v in parts.items()]

    def _read(self, state: _State, only: list[str] | None = None) -> DataFrame | None:
        paths = self._paths(state, only)
        if not paths:
            return None
        schema = StructType(list(state.schema.fields))
        if self.partition_by is None:
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = StructType([f for f in schema.fields if f.name != self.partition_by]
                                 + [schema[self.partition_by]])
        read_schema.add("table_version", IntegerType())
        df = (self.spark.read.schema(read_schema).option("basePath", f"{self.path}/data")
              .parquet(*paths))
        return df.select(*schema.fieldNames())

    def read(self) -> DataFrame:
        state = self._load()
        if state.version == 0:
            raise ValueError(f"keyed table {self.path} has no data yet")
        return self._read(state)

    # -- writing ----------------------------------------------------------
    def upsert(self, batch: DataFrame, batch_id: str | list[str] | None = None, order: str | None = None,
               sparse: bool = False, keep_order: bool = False, unique: bool = False,
               partitions: list[str] | None = None) -> bool:
        """Insert new keys and update existing ones from ``batch``.

        Whole rows are replaced, nulls included; with ``sparse`` a null field
        of the batch leaves the stored value in place. Within the batch the
        last row per key by ``order`` wins (per column for ``sparse``). With
        ``keep_order`` the order column is stored and a batch row replaces a
        stored row only when it is later. Returns False when ``batch_id`` was
        applied before. ``unique`` says the batch has one row per key;
        ``partitions`` names the partition values it touches, when known.
        Several batches that follow each other in ``order`` can be given as
        one, with a list of their ids; either all or none are applied before.
        """
        state = self._load()
        ids = [batch_id] if isinstance(batch_id, str) else batch_id or []
        known = [i in state.batches for i in ids]
        if any(known):
            if not all(known):
                raise ValueError(f"only some of these batches were applied before: {ids}")
            return False
        if not unique:
            batch = dedupe_last(batch, self.keys, order, sparse)
        if order is not None and order not in self.keys and not keep_order:
            batch = batch.drop(order)
        if self.partition_by is None:
            touched = [_ALL]
        elif partitions is not None:
            touched = [_partition_key(p) for p in partitions]
        else:
            touched = [_partition_key(r[0]) for r in
                       batch.select(self.partition_by).distinct().collect()]
        current = self._read(state, touched) if state.version else None
        if current is None:
            merged = batch
        elif keep_order:
            merged = dedupe_last(current.unionByName(batch, allowMissingColumns=True),
                                 self.keys, order)
        elif sparse:
            merged = _sparse_merge(current, batch, self.keys)
        else:
            merged = (current.join(batch.select(*self.keys), self.keys, "left_anti")
                      .unionByName(batch, allowMissingColumns=True))
        schema = merged.schema if state.schema is None else _merge_schema(state.schema, merged.schema)
        merged = merged.select(*[F.col(f.name) if f.name in merged.columns
                                 else F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in schema.fields])
        version = state.version + 1
        target = f"{self.path}/data/table_version={version}"
        if self.partition_by is not None:
            merged.write.mode("errorifexists").partitionBy(self.partition_by).parquet(target)
        else:
            merged.write.mode("errorifexists").parquet(target)
        partitions = dict(state.partitions)
        for p in touched:
            partitions[p] = version
        batches = _applied(state, ids)
        self._commit(_State(version, schema, partitions, batches))
        return True


    def rewrite(self, content: DataFrame, batch_id: str | None = None) -> None:
        """Publish ``content`` as the whole table (an unpartitioned table)."""
        if self.partition_by is not None:
            raise ValueError("rewrite is for unpartitioned tables")
        state = self._load()
        version = state.version + 1
        content.write.mode("errorifexists").parquet(f"{self.path}/data/table_version={version}")
        schema = content.schema if state.schema is None else _merge_schema(state.schema, content.schema)
        batches = _applied(state, batch_id)
        self._commit(_State(version, schema, {_ALL: version}, batches))

    def vacuum(self, keep: int = 2) -> list[int]:
        """Delete data versions this object wrote in this run that none of the
        last ``keep`` commits reads any more; returns the versions removed.
        Older commits stay readable only while their versions are kept."""
        live = set().union(*self._recent[-keep:]) if self._recent else set()
        doomed = [v for v in self._written if v not in live]
        for v in doomed:
            self._remove(f"{self.path}/data/table_version={v}")
        self._written = [v for v in self._written if v in live]
        self._recent = self._recent[-keep:]
        return doomed

    def _remove(self, folder: str) -> None:
        local = self._local_dir()
        if local is not None:
            shutil.rmtree(folder.removeprefix("file:"), ignore_errors=True)
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def delete(self, keys: DataFrame, batch_id: str | None = None) -> bool:
        """Remove the rows whose keys appear in ``keys``."""
        state = self._load()
        if state.version == 0 or (batch_id is not None and batch_id in state.batches):
            return False
        if self.partition_by is None:
            touched = [_ALL]
        else:
            touched = [_partition_key(r[0]) for r in
                       keys.select(self.partition_by).distinct().collect()]
        current = self._read(state, touched)
        if current is None:
            return False
        kept = current.join(keys.select(*self.keys), self.keys, "left_anti")
        version = state.version + 1
        target = f"{self.path}/data/table_version={version}"
        if self.partition_by is not None:
            kept.write.mode("errorifexists").partitionBy(self.partition_by).parquet(target)
        else:
            kept.write.mode("errorifexists").parquet(target)
        partitions = dict(state.partitions)
        for p in touched:
            partitions[p] = version
        batches = _applied(state, batch_id)
        self._commit(_State(version, state.schema, partitions, batches))
        return True


def _partition_key(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def _applied(state: _State, batch_id: str | list[str] | None) -> list[str]:
    ids = [batch_id] if isinstance(batch_id, str) else batch_id or []
    return (state.batches + ids)[-max(KEEP_BATCH_IDS, len(ids)):]


def _merge_schema(old: StructType, new: StructType) -> StructType:
    out = StructType(list(old.fields))
    for f in new.fields:
        if f.name not in out.fieldNames():
            out.add(f)
    return out


def dedupe_last(batch: DataFrame, keys: list[str], order: str | None = None,
                sparse: bool = False) -> DataFrame:
    """One row per key: the last by ``order``; per column for ``sparse``.

    Without ``order`` the rows of a key must be copies of each other.
    """
    values = [c for c in batch.columns if c not in keys and c != order]
    if order is None:
        return batch.dropDuplicates(keys)
    if sparse:
        aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in values]
    else:
        aggs = [F.max_by(F.struct(*values), F.col(order)).alias("_last")]
    out = batch.groupBy(*keys).agg(F.max(order).alias(order), *aggs)
    return out if sparse else out.select(*keys, order, "_last.*")


def _sparse_merge(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in current.columns if c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in batch.columns if c not in keys])
    joined = current.join(b, keys, "full_outer")
    cols = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if f"_new_{c}" in b.columns
            else F.col(c) for c in values]
    extra = [F.col(f"_new_{c}").alias(c) for c in batch.columns if c not in keys and c not in values]
    return joined.select(*keys, *cols, *extra)


def sparse_rows(target: DataFrame, updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Sparse upsert as a DataFrame: per column, the last non-null update wins
    over the stored value, across any number of updates per key."""
    last = dedupe_last(updates, keys, order, sparse=True).drop(order)
    return _sparse_merge(target, last, keys)
