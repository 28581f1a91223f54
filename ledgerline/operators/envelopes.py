"""JSON envelopes and request bodies of record batches.

An envelope is ``{"schema": ..., "payload": ...}``: the schema part is
built once from the DataFrame schema and spliced into every row as text,
the payload is ``to_json`` of the row. Record batches are request bodies
``{"records": [{"key", "value", "partition"}, ...]}`` whose values are
base64 text, any JSON, or Avro JSON with tagged unions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import avro_binary as A

_CONNECT_TYPES = {T.StringType: "string", T.BooleanType: "boolean", T.IntegerType: "int32",
                  T.LongType: "int64", T.FloatType: "float", T.DoubleType: "double",
                  T.ShortType: "int16", T.ByteType: "int8", T.BinaryType: "bytes"}


def connect_schema(schema: T.StructType, name: str | None = None) -> dict:
    """The envelope schema of a flat struct; timestamps are epoch millis."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            fields.append({"type": "int64", "optional": f.nullable, "field": f.name,
                           "name": "org.apache.kafka.connect.data.Timestamp", "version": 1})
        else:
            fields.append({"type": _CONNECT_TYPES[type(f.dataType)], "optional": f.nullable,
                           "field": f.name})
    out = {"type": "struct", "fields": fields, "optional": False}
    if name:
        out["name"] = name
    return out


def wrap(df: DataFrame, columns: list[str], name: str | None = None) -> Column:
    """The envelope text of ``columns`` of each row."""
    sub = df.select(*columns).schema
    schema_text = json.dumps(connect_schema(sub, name), separators=(",", ":"))
    payload = F.to_json(F.struct(*[
        (F.unix_millis(F.col(f.name)) if isinstance(f.dataType, T.TimestampType) else F.col(f.name))
        .alias(f.name) for f in sub.fields]), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload, F.lit("}"))


def unwrap(envelope: Column, schema: T.StructType, schemas_enabled: bool = True) -> Column:
    """The payload struct of an envelope (or of bare JSON without schemas)."""
    wire = T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType)
                                       else f.dataType) for f in schema.fields])
    if schemas_enabled:
        payload = F.from_json(envelope, T.StructType([T.StructField("payload", wire)]))["payload"]
    else:
        payload = F.from_json(envelope, wire)
    return F.struct(*[(F.timestamp_millis(payload[f.name]) if isinstance(f.dataType, T.TimestampType)
                       else payload[f.name]).alias(f.name) for f in schema.fields])


_BODY = "struct<records: array<struct<key: variant, value: variant, partition: int>>>"


def unpack(bodies: DataFrame, fmt: str, avro_value: A.AvroRecord | None = None) -> DataFrame:
    """Records of request bodies: ``body_id, position, key, partition, value``.

    ``fmt`` is ``binary`` (base64 key and value, decoded to text), ``json``
    (any JSON value, returned as JSON text) or ``avro`` (Avro JSON of
    ``avro_value``: tagged unions such as ``{"int": 25}`` become plain
    values; returned as JSON text).
    """
    parsed = bodies.select("body_id", F.from_json("body", _BODY).alias("b"))
    recs = parsed.select("body_id", F.posexplode("b.records").alias("position", "r"))
    key_text = F.variant_get("r.key", "$", "string")
    if fmt == "binary":
        key = F.decode(F.unbase64(key_text), "UTF-8")
        value = F.decode(F.unbase64(F.variant_get("r.value", "$", "string")), "UTF-8")
    elif fmt == "json":
        key = key_text
        value = F.to_json("r.value")
    elif fmt == "avro":
        if avro_value is None:
            raise ValueError("avro bodies need the value schema")
        key = key_text
        value = F.to_json(_avro_json_struct(F.col("r.value"), avro_value), {"ignoreNullFields": "false"})
    else:
        raise ValueError(f"unknown body format {fmt}")
    return recs.select("body_id", "position", key.alias("key"),
                       F.col("r.partition").alias("partition"), value.alias("value"))


_VARIANT_TYPE = {"string": "string", "int": "int", "long": "bigint", "float": "float",
                 "double": "double", "boolean": "boolean"}


def _avro_json_struct(v: Column, record: A.AvroRecord) -> Column:
    cols = []
    for f in record.fields:
        path = f"$.{f.name}"
        if f.nullable:
            branches = [F.try_variant_get(v, f"{path}.{t}", _VARIANT_TYPE[t])
                        for t in f.type if t != "null"]
            c = F.coalesce(*branches) if len(branches) > 1 else branches[0]
        else:
            c = F.try_variant_get(v, path, _VARIANT_TYPE[f.type])
        cols.append(c.alias(f.name))
    return F.struct(*cols)


def avro_json(record: A.AvroRecord, row: dict) -> Column:
    """Avro JSON of column values, unions tagged by branch (for building bodies)."""
    parts = []
    for f in record.fields:
        c = row[f.name]
        if f.nullable:
            c = F.when(c.isNotNull(), F.create_map(F.lit(f.base), c))
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
