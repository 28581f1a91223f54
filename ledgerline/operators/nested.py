"""Customers shaped into the nested record: optional middle name, a list of
emails, an address with a two-type postcode and an enum, and a signup time.

The schema below is a valid Avro form of that record (enum symbols may not
hold spaces, so the post-box symbol is written ``PO_BOX``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Address kinds of the nested customer record.
ADDRESS_TYPES = ["PO_BOX", "RESIDENTIAL", "ENTERPRISE"]

NESTED_CUSTOMER_SCHEMA = json.dumps({
    "type": "record", "name": "Customer", "namespace": "com.example",
    "fields": [
        {"name": "partition", "type": "int"},
        {"name": "offset", "type": "long"},
        {"name": "first_name", "type": "string"},
        {"name": "middle_name", "type": ["null", "string"], "default": None},
        {"name": "last_name", "type": "string"},
        {"name": "age", "type": "int"},
        {"name": "height", "type": "float"},
        {"name": "weight", "type": "float"},
        {"name": "automated_email", "type": "boolean", "default": True},
        {"name": "customer_emails", "type": {"type": "array", "items": "string"}, "default": []},
        {"name": "customer_address", "default": None, "type": ["null", {
            "type": "record", "name": "CustomerAddress",
            "fields": [
                {"name": "address", "type": "string"},
                {"name": "city", "type": "string"},
                {"name": "postcode", "type": ["string", "int"]},
                {"name": "type", "type": {"type": "enum", "name": "AddressType",
                                          "symbols": ADDRESS_TYPES}},
            ]}]},
        {"name": "signup_ts", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ]})


def conform(customers: DataFrame, signup: str = "timestamp") -> DataFrame:
    """Nested customer rows from flat v2 customers with a signup time.

    The email list holds the email when it is not empty; the customers carry
    no address, so the optional address is null; the signup time is kept
    to the millisecond, as the record stores it.
    """
    emails = F.when(F.col("email").isNotNull() & (F.col("email") != ""),
                    F.array("email")).otherwise(F.array().cast("array<string>"))
    automated = (F.col("automated_email") if "automated_email" in customers.columns
                 else F.lit(True))
    address = F.lit(None).cast(
        "struct<address:string,city:string,postcode:struct<member0:string,member1:int>,type:string>")
    return customers.select(
        "partition", "offset", "first_name", F.lit(None).cast("string").alias("middle_name"),
        "last_name", "age", "height", "weight", automated.alias("automated_email"),
        emails.alias("customer_emails"), address.alias("customer_address"),
        F.timestamp_millis(F.unix_millis(signup)).alias("signup_ts"))


# Kinds of address, as stored and as the enum of the record names them.
_STORED_TYPES = {"PO BOX": "PO_BOX", "RESIDENTIAL": "RESIDENTIAL", "ENTERPRISE": "ENTERPRISE"}


def latest_addresses(addresses: DataFrame) -> DataFrame:
    """The address with the greatest id of each customer key, in ``a``."""
    values = F.struct("address", "city", "postcode_text", "postcode_number", "address_type", "signup_time")
    return addresses.groupBy("customer_key").agg(F.max_by(values, "address_id").alias("a"))


def with_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Adds each customer's address ``a`` and ``reject_reason``, null if the nested record can hold it."""
    key = F.lower(F.concat("first_name", F.lit("-"), "last_name"))
    joined = customers.withColumn("customer_key", key).join(latest_addresses(addresses), "customer_key", "left")
    a = F.col("a")
    reason = F.coalesce(
        F.when(a.isNull(), F.lit("no address")),
        F.when(a.address.isNull() | a.city.isNull(), F.lit("no street or city")),
        F.when(a.signup_time.isNull(), F.lit("no signup time")),
        F.when(a.postcode_text.isNull() == a.postcode_number.isNull(), F.lit("not exactly one postcode")),
        F.when(F.coalesce(~a.address_type.isin(*_STORED_TYPES), F.lit(True)), F.lit("no such address type")))
    return joined.drop("customer_key").withColumn("reject_reason", reason)


def nested_rows(customers: DataFrame) -> DataFrame:
    """Customers with an address, from :func:`with_address`, as nested records of the schema above."""
    a = F.col("a")
    emails = F.when(F.col("email") != "", F.array("email")).otherwise(F.array().cast("array<string>"))
    postcode = F.struct(a.postcode_text.alias("member0"), a.postcode_number.alias("member1"))
    kinds = F.create_map(*[F.lit(x) for pair in _STORED_TYPES.items() for x in pair])
    return customers.select(
        "partition", "offset", "first_name", F.lit(None).cast("string").alias("middle_name"), "last_name", "age",
        "height", "weight", F.coalesce("automated_email", F.lit(True)).alias("automated_email"),
        F.coalesce(emails, F.array().cast("array<string>")).alias("customer_emails"),
        F.struct(a.address.alias("address"), a.city.alias("city"), postcode.alias("postcode"),
                 F.element_at(kinds, a.address_type).alias("type")).alias("customer_address"),
        F.timestamp_millis(F.unix_millis(a.signup_time)).alias("signup_ts"))


def flat_rows(nested: DataFrame) -> DataFrame:
    """Nested records with the address in columns of its own."""
    a = F.col("customer_address")
    kinds = F.create_map(*[F.lit(x) for stored, named in _STORED_TYPES.items() for x in (named, stored)])
    return nested.select(
        "partition", "offset", "first_name", "last_name", "age", "height", "weight", "automated_email",
        "customer_emails", a.address.alias("address"), a.city.alias("city"),
        a.postcode.member0.alias("postcode_text"), a.postcode.member1.alias("postcode_number"),
        F.element_at(kinds, a.type).alias("address_type"), "signup_ts")
