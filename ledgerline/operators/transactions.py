"""Bank transactions: JSON ``{name, price, time}`` values keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.timefn import iso_utc_millis

ISO_DATE_TIME = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
                 r"(?:Z|[+-]\d{2}:\d{2})?$")


def parse_transactions(log: DataFrame) -> DataFrame:
    """Adds ``name``, ``price``, ``time`` and ``reject_reason`` (null if valid).

    Valid: a JSON object with a string name, an integer price and an
    ISO-8601 date-time with a time of day (no zone means UTC).
    """
    # Exploded, so that Spark doesn't parse the value anew for every column and filter that uses it.
    staged = log.select("*", F.explode(F.array(J.parse(F.col("value")))).alias("_doc"))
    d = F.col("_doc")
    name = J.string_at(d, "$.name")
    price = J.integer_at(d, "$.price")
    text = J.string_at(d, "$.time")
    zoned = F.when(text.rlike(r"(?:Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    time = F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))
    reason = F.coalesce(
        F.when(d.isNull(), F.lit("value is not JSON")),
        F.when(~J.is_object(d), F.lit("value is not a JSON object")),
        F.when(name.isNull(), F.lit("name is missing or not a string")),
        F.when(price.isNull(), F.lit("price is missing or not an integer")),
        F.when(time.isNull(), F.lit("time is missing or not an ISO-8601 date-time")))
    return staged.select(*log.columns, name.alias("name"), price.alias("price"),
                         time.alias("time"), reason.alias("reject_reason"))


def account_balance(parsed: DataFrame) -> DataFrame:
    """Per name: transactions, sum of prices, latest time (map-side combined)."""
    return (parsed.where(F.col("reject_reason").isNull())
            .groupBy("name")
            .agg(F.count("*").alias("tx_count"), F.sum("price").cast("long").alias("balance"),
                 F.max("time").alias("latest_time")))


def transaction_rejects(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", "key", "value", F.col("reject_reason").alias("reason")))


def transactions_to_json(parsed: DataFrame) -> DataFrame:
    """Valid transactions as keyed JSON with ISO-8601 UTC millisecond times."""
    body = F.to_json(F.struct(F.col("name"), F.col("price"), iso_utc_millis(F.col("time")).alias("time")))
    return (parsed.where(F.col("reject_reason").isNull())
            .select("partition", "offset", F.col("name").alias("key"), body.alias("json")))
