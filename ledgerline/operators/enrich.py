"""Enrich a fact log from a changing dimension changelog.

Both logs share one order column (``seq``). A fact sees the dimension row
of its key with the greatest smaller ``seq`` (as of the fact), or the final
dimension table (snapshot, what a replay sees). A null dimension value is a
delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import latest_by_key
from ledgerline.operators.ordered import last_before


def joined_value(fact_value: Column, dim_value: Column) -> Column:
    """``Purchase=<p> ,UserInfo=[<u>]``, or ``... ,UserInfo=null`` without one."""
    return F.when(dim_value.isNotNull(),
                  F.concat(F.lit("Purchase="), fact_value, F.lit(" ,UserInfo=["), dim_value,
                           F.lit("]"))) \
        .otherwise(F.concat(F.lit("Purchase="), fact_value, F.lit(" ,UserInfo=null")))


def as_of_dimension(facts: DataFrame, dims: DataFrame, key: str = "key", order: str = "seq",
                    bucket_size: int = 1 << 20) -> DataFrame:
    """Facts (non-null key) with ``dim_value``: the dimension value current
    just before each fact, null when unknown or deleted.

    Deletes are carried inside a struct so a delete is not skipped over.
    """
    f = facts.where(F.col(key).isNotNull()).select(
        key, order, F.col("value").alias("_fact_value"), F.lit(False).alias("_src"),
        F.lit(None).cast("string").alias("_dim_value"))
    d = dims.select(key, order, F.lit(None).cast("string").alias("_fact_value"),
                    F.lit(True).alias("_src"), F.col("value").alias("_dim_value"))
    bucket = F.floor(F.col(order) / bucket_size)
    looked = last_before(f.unionByName(d), key, order, bucket,
                         F.struct(F.col("_dim_value").alias("v")), F.col("_src"), "_state")
    return (looked.where(~F.col("_src"))
            .select(order, key, F.col("_fact_value").alias("value"),
                    F.col("_state.v").alias("dim_value")))


def enrich_left(facts: DataFrame, dims: DataFrame, **kw) -> DataFrame:
    m = as_of_dimension(facts, dims, **kw)
    return m.select("seq", "key", joined_value(F.col("value"), F.col("dim_value")).alias("value"))


def enrich_inner(facts: DataFrame, dims: DataFrame, **kw) -> DataFrame:
    m = as_of_dimension(facts, dims, **kw).where(F.col("dim_value").isNotNull())
    return m.select("seq", "key", joined_value(F.col("value"), F.col("dim_value")).alias("value"))


def enrich_snapshot(facts: DataFrame, dims: DataFrame, key: str = "key",
                    order: str = "seq") -> DataFrame:
    """Facts joined to the dimension table's final state; ``matched`` tells
    whether the key exists at the end. The join is left to Spark: adaptive
    execution broadcasts the table when its measured size is small and
    splits a hot key of the fact side otherwise."""
    table = latest_by_key(dims, key, order).select(key, F.col("value").alias("_dim_value"))
    joined = facts.where(F.col(key).isNotNull()).join(table, key, "left")
    return joined.select(order, key, joined_value(F.col("value"), F.col("_dim_value")).alias("value"),
                         F.col("_dim_value").isNotNull().alias("matched"))
