"""Posted request bodies that carry records for topics' logs.

A body is ``{"records": [{"key", "value", "partition"}, ..]}``. A request is
appended whole or refused whole, with a reason. All checks are column
expressions over the parsed body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.ordered import running_sum

PARTITIONS = 3
BINARY, AVRO = "rest-binary", "rest-avro"
# Requests whose records are numbered in one task, at most.
REQUESTS_PER_RANGE = 10_000

_BASE64 = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
# A user in Avro's JSON form: a name, and an age that is null or tagged with its type.
_USERS = ["OBJECT<age: VOID, name: STRING>", "OBJECT<age: OBJECT<int: BIGINT>, name: STRING>"]


def _absent(record: Column, path: str) -> Column:
    return F.coalesce(J.kind(record, path), F.lit("VOID")) == "VOID"


def _base64(record: Column, path: str) -> Column:
    return _absent(record, path) | F.coalesce(J.string_at(record, path).rlike(_BASE64), F.lit(False))


def _partition(record: Column) -> Column:
    return _absent(record, "$.partition") | F.coalesce(
        J.integer_at(record, "$.partition").between(0, PARTITIONS - 1), F.lit(False))


def _user(record: Column) -> Column:
    age = F.try_variant_get(record, "$.value.age.int", "long")
    return (F.coalesce(J.kind(record, "$.value").isin(*_USERS), F.lit(False))
            & F.coalesce(age.between(-2 ** 31, 2 ** 31 - 1), F.lit(True)))


def checked(requests: DataFrame) -> DataFrame:
    """Adds ``records`` (a list of variants) and ``reason`` (null if the request is accepted)."""
    body, records, topic = F.col("_body"), F.col("records"), F.col("topic")
    reason = F.coalesce(
        F.when(~J.is_object(body), F.lit("the body is not a JSON object")),
        F.when(records.isNull() | (F.size(records) == 0), F.lit("no list of records")),
        F.when(~F.forall(records, J.is_object), F.lit("a record is not an object")),
        F.when(~F.forall(records, _partition), F.lit("no such partition")),
        F.when((topic == BINARY) & ~F.forall(records, lambda r: _base64(r, "$.key") & _base64(r, "$.value")),
               F.lit("a key or value is not base64 text")),
        F.when((topic == AVRO) & J.string_at(body, "$.value_schema").isNull(), F.lit("no value schema")),
        F.when((topic == AVRO) & ~F.forall(records, _user), F.lit("a value does not fit the schema")))
    return (requests.withColumn("_body", J.parse(F.col("body")))
            .withColumn("records", F.try_variant_get(body, "$.records", "array<variant>"))
            .withColumn("reason", reason).drop("_body"))


def _value_text(topic: Column, record: Column) -> Column:
    user = F.struct(J.string_at(record, "$.value.name").alias("name"),
                    F.try_variant_get(record, "$.value.age.int", "int").alias("age"))
    return (F.when(_absent(record, "$.value"), F.lit(None).cast("string"))
            .when(topic == BINARY, J.string_at(record, "$.value"))
            .when(topic == AVRO, F.to_json(user, {"ignoreNullFields": "false"}))
            .otherwise(F.to_json(F.try_variant_get(record, "$.value", "variant"))))


def log_records(accepted: DataFrame, range_size: int = REQUESTS_PER_RANGE) -> DataFrame:
    """One row per record of accepted requests, with its partition and offset.

    A given partition is kept. Other records go by their key, so that equal
    keys of a topic share a partition, or by their place if they have none.
    Offsets count up from 0 per topic and partition, by request and place.
    They come from counts per range of requests, so no task sorts a whole log.
    """
    record = F.col("r")
    rows = accepted.select("topic", "batch_id", F.posexplode("records").alias("position", "r")).select(
        "topic", "batch_id", "position", J.integer_at(record, "$.partition").cast("int").alias("given"),
        F.try_variant_get(record, "$.key", "string").alias("key"), _value_text(F.col("topic"), record).alias("value"))
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("batch_id", "position"))
    placed = rows.withColumn("partition", F.coalesce("given", F.pmod(spread, F.lit(PARTITIONS)).cast("int")))
    numbered = running_sum(placed, ["topic", "partition"], ["batch_id", "position"],
                           F.floor(F.col("batch_id") / range_size), out="offset")
    return numbered.select("topic", "batch_id", "position", "partition", (F.col("offset") - 1).alias("offset"),
                           "key", "value")
