"""Running totals in a global order without sorting a hot key in one task.

A plain window ``partitionBy(key).orderBy(order)`` sends every row of a key
to one task. Here the order is first cut into buckets (time or offset
ranges that follow the order). Each key's total per bucket is aggregated,
the totals of earlier buckets are summed per key over the small bucket
table, and the running total inside a bucket is a window over
``(key, bucket)`` only. A hot key is thus spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                value: Column | None = None, out: str = "count") -> DataFrame:
    """Add ``out``: the sum of ``value`` (default 1) over rows of the same
    keys up to and including this row, by ``order``.

    ``bucket`` must not decrease along ``order``.
    """
    value = F.lit(1).cast("long") if value is None else value
    staged = df.withColumn("_bucket", bucket).withColumn("_v", value)
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (staged.join(prefix, [*keys, "_bucket"])
            .withColumn(out, (F.col("_before") + F.sum("_v").over(inside)).cast("long"))
            .drop("_bucket", "_v", "_before"))


def last_before(rows: DataFrame, key: str, order: str, bucket: Column,
                carried: Column, is_source: Column, out: str) -> DataFrame:
    """For every row, the ``carried`` value of the latest source row of the
    same key at or before it in ``order`` (null if none).

    Source rows carry a non-null ``carried`` struct; other rows are looked up.
    On equal ``order`` a source row comes first. Rows are bucketed along
    ``order`` so a hot key is spread over buckets; rows with a null key are
    left out.
    """
    staged = (rows.withColumn("_bucket", bucket)
              .withColumn("_carried", F.when(is_source, carried))
              .withColumn("_tie", F.when(is_source, 0).otherwise(1)))
    inside = Window.partitionBy(key, "_bucket").orderBy(order, "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = staged.groupBy(key, "_bucket").agg(
        F.max_by("_carried", F.when(F.col("_carried").isNotNull(), F.col(order))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry_in = per_bucket.select(key, "_bucket",
                                 F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (staged.join(carry_in, [key, "_bucket"])
            .withColumn(out, F.coalesce(F.last("_carried", ignorenulls=True).over(inside),
                                        F.col("_carry")))
            .drop("_bucket", "_carried", "_carry", "_tie"))
