"""Favourite-colour votes: a log of ``user,colour`` texts turned into a
table of current votes and counts per colour, with retractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordered import running_sum

# Colours that count as a vote.
VALID_COLOURS = ["blue", "green", "red"]


def valid_votes(log: DataFrame, colours: list[str] | None = None) -> DataFrame:
    """``offset, user, colour`` of values with a comma and a valid colour.

    The user is the lower-cased text before the first comma and the colour
    the lower-cased text between the first and second comma; nothing is
    trimmed and later fields are ignored.
    """
    colours = colours or VALID_COLOURS
    parts = F.split(F.col("value"), ",", -1)
    return (log.where(F.col("value").contains(","))
            .select("offset", F.lower(F.get(parts, 0)).alias("user"),
                    F.lower(F.get(parts, 1)).alias("colour"))
            .where(F.col("colour").isin(*colours)))


def latest_colour_by_user(votes: DataFrame) -> DataFrame:
    return votes.groupBy("user").agg(F.max_by("colour", "offset").alias("colour"))


def favourite_colour_count(votes: DataFrame) -> DataFrame:
    """Users per current colour; a colour whose voters all moved stays at 0."""
    counts = latest_colour_by_user(votes).groupBy("colour").agg(F.count("*").alias("count"))
    voted = votes.select("colour").distinct()
    return (voted.join(counts, "colour", "left")
            .select("colour", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def colour_count_changelog(votes: DataFrame, bucket_offsets: int = 1 << 20,
                           prior_colours: DataFrame | None = None,
                           prior_counts: DataFrame | None = None) -> DataFrame:
    """The count updates each vote causes: the old colour lowered (step 0),
    then the new colour raised (step 1).

    The previous colour of a user and the running counts per colour are
    both computed over offset buckets, so neither a hot user nor one of the
    three colours ends up in a single task. ``prior_colours`` (user, colour)
    and ``prior_counts`` (colour, count) carry state from votes before these.
    """
    bucket = F.floor(F.col("offset") / bucket_offsets)
    with_prev = previous_colour(votes, bucket)
    if prior_colours is not None:
        prior = prior_colours.select("user", F.col("colour").alias("_prior"))
        with_prev = (with_prev.join(prior, "user", "left")
                     .withColumn("previous", F.coalesce("previous", "_prior")).drop("_prior"))
    retract = (with_prev.where(F.col("previous").isNotNull())
               .select("offset", F.lit(0).alias("step"), F.col("previous").alias("colour"),
                       F.lit(-1).cast("long").alias("delta")))
    add = with_prev.select("offset", F.lit(1).alias("step"), "colour",
                           F.lit(1).cast("long").alias("delta"))
    counted = running_sum(retract.unionByName(add), ["colour"], ["offset", "step"], bucket,
                          F.col("delta"))
    if prior_counts is not None:
        before = prior_counts.select("colour", F.col("count").alias("_before"))
        counted = (counted.join(F.broadcast(before), "colour", "left")
                   .withColumn("count", F.col("count") + F.coalesce("_before", F.lit(0))))
    return counted.select("offset", "step", "colour", "count")


def previous_colour(votes: DataFrame, bucket: Column) -> DataFrame:
    """Each vote with the user's colour just before it (null for a first vote).

    Inside an offset bucket this is a ``lag``; the first vote of a bucket
    takes the user's last colour from the nearest earlier bucket.
    """
    staged = votes.withColumn("_bucket", bucket)
    per_bucket = staged.groupBy("user", "_bucket").agg(
        F.max_by("colour", "offset").alias("_last"))
    carry = per_bucket.select(
        "user", "_bucket",
        F.lag("_last").over(Window.partitionBy("user").orderBy("_bucket")).alias("_carry"))
    inside = Window.partitionBy("user", "_bucket").orderBy("offset")
    return (staged.join(carry, ["user", "_bucket"])
            .withColumn("previous", F.coalesce(F.lag("colour").over(inside), F.col("_carry")))
            .drop("_bucket", "_carry"))
