"""Avro customer records on a log: decode, resolve versions, re-encode.

Messages are a zero byte, a 4-byte big-endian schema id and an Avro binary
body. Bodies are decoded in Arrow batches on the executors (Spark's own
``from_avro`` needs the external Avro package); version resolution,
defaults and rejects are then plain column expressions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import avro_binary as A

# Customer schema versions, by registry id.
CUSTOMER_V1 = A.AvroRecord("Customer", (
    A.AvroField("first_name", "string"), A.AvroField("last_name", "string"),
    A.AvroField("age", "int"), A.AvroField("height", "float"), A.AvroField("weight", "float"),
    A.AvroField("automated_email", "boolean", True),
), namespace="com.example")
CUSTOMER_V2 = A.AvroRecord("Customer", (
    A.AvroField("first_name", "string"), A.AvroField("last_name", "string"),
    A.AvroField("age", "int"), A.AvroField("height", "float"), A.AvroField("weight", "float"),
    A.AvroField("phone_number", ["null", "string"], None), A.AvroField("email", "string", ""),
), namespace="com.example")
CUSTOMER_SCHEMAS = {1: CUSTOMER_V1, 2: CUSTOMER_V2}

_SPARK = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
          "float": T.FloatType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def _all_fields(registry: dict[int, A.AvroRecord]) -> list[A.AvroField]:
    seen: dict[str, A.AvroField] = {}
    for schema in registry.values():
        for f in schema.fields:
            seen.setdefault(f.name, f)
    return list(seen.values())


def decoded_schema(registry: dict[int, A.AvroRecord]) -> T.StructType:
    fields = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
              T.StructField("schema_id", T.IntegerType()),
              T.StructField("reject_reason", T.StringType())]
    fields += [T.StructField(f.name, _SPARK[f.base]) for f in _all_fields(registry)]
    return T.StructType(fields)


def _decode_one(value: bytes | None, registry) -> tuple[int | None, str | None, dict]:
    if value is None:
        return None, "null value", {}
    if len(value) < 5:
        return None, "shorter than the 5-byte header", {}
    if value[0] != 0:
        return None, "wrong magic byte", {}
    schema_id = struct.unpack(">i", value[1:5])[0]
    schema = registry.get(schema_id)
    if schema is None:
        return schema_id, f"unknown schema id {schema_id}", {}
    try:
        return schema_id, None, A.decode(schema, value[5:])
    except A.AvroDecodeError as e:
        return schema_id, f"bad body: {e}", {}


def decode_messages(log: DataFrame, registry: dict[int, A.AvroRecord] | None = None) -> DataFrame:
    """Decode every message; undecodable ones carry a ``reject_reason``.

    Columns: partition, offset, schema_id, reject_reason and every field of
    any writer schema, null where the writer has no such field.
    """
    registry = registry or CUSTOMER_SCHEMAS
    schema = decoded_schema(registry)
    names = [f.name for f in _all_fields(registry)]
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cols = {n: [] for n in arrow_schema.names}
            parts = b.column("partition").to_pylist()
            offs = b.column("offset").to_pylist()
            for p, o, v in zip(parts, offs, b.column("value").to_pylist()):
                sid, reason, rec = _decode_one(v, registry)
                cols["partition"].append(p)
                cols["offset"].append(o)
                cols["schema_id"].append(sid)
                cols["reject_reason"].append(reason)
                for n in names:
                    cols[n].append(rec.get(n))
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return log.select("partition", "offset", "value").mapInArrow(run, schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string(),
            T.FloatType: pa.float32(), T.DoubleType: pa.float64(),
            T.BooleanType: pa.bool_()}[type(t)]


def resolve(decoded: DataFrame, reader: A.AvroRecord,
            registry: dict[int, A.AvroRecord] | None = None) -> DataFrame:
    """Read decoded records with ``reader``: fields the writer lacks take the
    reader's default (an error if it has none); extra writer fields drop."""
    registry = registry or CUSTOMER_SCHEMAS
    ok = decoded.where(F.col("reject_reason").isNull())
    cols: list[Column] = []
    for f in reader.fields:
        spark_type = _SPARK[f.base]
        expr = None
        for sid, writer in registry.items():
            has = f.name in writer.field_names()
            if has:
                branch = F.col(f.name)
            elif f.default is not A.NO_DEFAULT:
                branch = F.lit(f.default).cast(spark_type)
            else:
                branch = F.raise_error(F.lit(f"schema {sid} lacks {f.name}, which has no default"))
            cond = F.col("schema_id") == sid
            expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
        cols.append(expr.cast(spark_type).alias(f.name))
    return ok.select("partition", "offset", "schema_id", *cols)


def rejects(decoded: DataFrame, log: DataFrame) -> DataFrame:
    bad = decoded.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("reject_reason").alias("reason"))
    return log.select("partition", "offset", "value").join(bad, ["partition", "offset"])


def version_batches(decoded: DataFrame, registry: dict[int, A.AvroRecord] | None = None):
    """Decoded messages per writer version, in version order, each with only
    the fields its writer has."""
    registry = registry or CUSTOMER_SCHEMAS
    ok = decoded.where(F.col("reject_reason").isNull())
    for sid in sorted(registry):
        yield sid, ok.where(F.col("schema_id") == sid).select(
            "partition", "offset", "schema_id", *registry[sid].field_names())


def evolve_table(decoded: DataFrame, registry: dict[int, A.AvroRecord] | None = None) -> DataFrame:
    """One table loaded version by version; each version adds its new
    columns, and rows keep null for fields their writer lacked."""
    registry = registry or CUSTOMER_SCHEMAS
    ok = decoded.where(F.col("reject_reason").isNull())
    table = None
    for sid in sorted(registry):
        part = ok.where(F.col("schema_id") == sid).select(
            "partition", "offset", "schema_id", *registry[sid].field_names())
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    return table


def encode_messages(rows: DataFrame, schema_id: int,
                    registry: dict[int, A.AvroRecord] | None = None) -> DataFrame:
    """``partition, offset, value``: each row framed and Avro-encoded with the
    writer schema ``schema_id``."""
    registry = registry or CUSTOMER_SCHEMAS
    writer = registry[schema_id]
    names = writer.field_names()
    out_schema = T.StructType([T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()),
                               T.StructField("value", T.BinaryType())])
    arrow_schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                              ("value", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data = b.to_pydict()
            values = [A.frame(schema_id, A.encode(writer, {n: data[n][i] for n in names}))
                      for i in range(b.num_rows)]
            yield pa.RecordBatch.from_pydict(
                {"partition": data["partition"], "offset": data["offset"], "value": values},
                schema=arrow_schema)

    return rows.select("partition", "offset", *names).mapInArrow(run, out_schema)


def to_json_records(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Rows as JSON objects of ``fields``; nulls written as JSON null."""
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select("partition", "offset", body.alias("json"))


# Avro file format class; the short name "avro" needs the external package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def with_position_schema(record: A.AvroRecord) -> str:
    """The record schema plus partition, offset and schema_id fields."""
    extra = (A.AvroField("partition", "int"), A.AvroField("offset", "long"),
             A.AvroField("schema_id", "int"))
    return A.AvroRecord(record.name, extra + record.fields, record.namespace).to_json()


def write_avro_files(rows: DataFrame, path: str, avro_schema: str) -> None:
    rows.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode("errorifexists").save(path)


def read_avro_files(spark, path: str, avro_schema: str | None = None) -> DataFrame:
    """Avro container files read with their embedded schema, or resolved to
    ``avro_schema``: fields the writer lacks take the reader's defaults and
    fields the reader lacks are dropped."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)
