"""Social posts: JSON documents on a log, filtered and indexed.

Each value is parsed once into a variant column; all rules read typed paths
of that variant, so broken JSON and wrongly typed fields are handled
without exceptions and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.text import mentions_any
from ledgerline.operators.validation import violations

# Whitelisted fields of the relational post table and their types.
POST_TABLE_FIELDS = [("id", "long"), ("created_at", "string"), ("text", "string"),
                     ("lang", "string"), ("is_retweet", "boolean")]
ARRIVAL = ("timestamp", "partition", "offset")


def with_doc(log: DataFrame) -> DataFrame:
    """Adds ``doc`` (variant, null for broken JSON) and ``is_doc``."""
    return log.withColumn("doc", J.parse(F.col("value"))) \
        .withColumn("is_doc", J.is_object(F.col("doc")))


def popular(posts: DataFrame, min_followers: int = 10000) -> DataFrame:
    """Records whose author has more than ``min_followers`` followers.

    The count may be a number or a numeric string; anything else is 0.
    """
    followers = F.coalesce(F.when(F.col("is_doc"), J.loose_long_at(F.col("doc"), "$.user.followers_count")),
                           F.lit(0))
    return posts.where(followers > min_followers).select("partition", "offset", "value")


def retweets(posts: DataFrame) -> DataFrame:
    flag = J.boolean_at(F.col("doc"), "$.is_retweet")
    return posts.where(F.col("is_doc") & F.coalesce(flag, F.lit(False))) \
        .select("partition", "offset", "value")


def high_friends(posts: DataFrame, min_friends: int = 500) -> DataFrame:
    friends = J.number_at(F.col("doc"), "$.user.friends_count")
    return posts.where(F.col("is_doc") & F.coalesce(friends > min_friends, F.lit(False))) \
        .select("partition", "offset", "value")


def track_terms(posts: DataFrame, terms: list[str], lang: str | None = None) -> DataFrame:
    """Documents whose text holds any term as a whole word, in any case."""
    text = J.string_at(F.col("doc"), "$.text")
    cond = F.col("is_doc") & F.coalesce(mentions_any(text, terms), F.lit(False))
    if lang is not None:
        cond = cond & F.coalesce(J.string_at(F.col("doc"), "$.lang") == lang, F.lit(False))
    return posts.where(cond).select("partition", "offset", "value")


def with_post_id(posts: DataFrame) -> DataFrame:
    """Adds ``id`` (top-level string ``id_str``) and ``reject_reason``."""
    id_str = J.string_at(F.col("doc"), "$.id_str")
    reason = F.coalesce(F.when(~F.col("is_doc"), F.lit("value is not a JSON object")),
                        F.when(id_str.isNull(), F.lit("no string id_str")))
    return posts.withColumn("id", F.when(F.col("is_doc"), id_str)) \
        .withColumn("reject_reason", reason)


def index_by_id(posts_with_id: DataFrame) -> DataFrame:
    """One row per id with the latest document by arrival, whole."""
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    return (posts_with_id.where(F.col("reject_reason").isNull())
            .groupBy("id")
            .agg(F.max_by(F.struct(order.alias("o"), F.col("value").alias("doc")), order).alias("_l"))
            .select("id", F.col("_l.o").alias("o"), F.col("_l.doc").alias("doc")))


def index_rejects(posts_with_id: DataFrame) -> DataFrame:
    return (posts_with_id.where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", "value", F.col("reject_reason").alias("reason")))


def index_by_offset(posts: DataFrame, topic: str = "posts") -> DataFrame:
    """Documents keyed by log position: ``<topic>+<partition>+<offset>``."""
    doc_id = F.concat_ws("+", F.lit(topic), F.col("partition").cast("string"),
                         F.col("offset").cast("string"))
    return posts.where(F.col("is_doc")).select(doc_id.alias("doc_id"), F.col("value").alias("doc"))


def post_rows(posts: DataFrame, topic: str = "posts",
              fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Whitelisted top-level fields of each document; a wrong type is null."""
    readers = {"long": J.integer_at, "string": J.string_at, "boolean": J.boolean_at}
    cols = [readers[kind](F.col("doc"), f"$.{name}").alias(name)
            for name, kind in (fields or POST_TABLE_FIELDS)]
    return posts.where(F.col("is_doc")).select(F.lit(topic).alias("topic"), "partition", "offset", *cols)


# The members that a post must have.
POST_MEMBERS = {"created_at": "string", "id_str": "string", "text": "string", "lang": "string", "id": "integer",
                "is_retweet": "boolean",
                "user": {"screen_name": "string", "id": "integer", "followers_count": "integer",
                         "friends_count": "integer"}}


def with_errors(posts: DataFrame) -> DataFrame:
    """Adds ``errors``: all departures from the members that a post must have."""
    no_object = F.array(F.struct(F.lit("").alias("path"), F.lit("type").alias("problem")))
    return posts.withColumn("errors", F.when(F.col("is_doc"), violations(F.col("doc"), POST_MEMBERS))
                            .otherwise(no_object))


# Names of days and months in a post's time of creation.
_DAYS, _MONTHS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun", "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_CREATED = rf"^(?:{_DAYS}) ({_MONTHS}) (\d\d) (\d\d):(\d\d):(\d\d) \+0000 (\d{{4}})$"


def created_day(text: Column) -> Column:
    """The UTC date of a time such as ``Mon Mar 18 09:30:00 +0000 2019``; null for any other text."""
    def part(group: int) -> Column:
        return F.regexp_extract(text, _CREATED, group)

    month = F.array_position(F.split(F.lit(_MONTHS), r"\|"), part(1)).cast("int")
    day, hour, minute, second, year = (part(g).cast("int") for g in range(2, 7))
    made = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"))
    in_utc = F.date_from_unix_date(F.floor(F.unix_micros(made) / 86_400_000_000).cast("int"))
    return F.when(text.rlike(_CREATED), in_utc)


def term_trends(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Per day and term: documents that mention it, their authors, and retweets among them.

    ``documents`` has one row per document, its text in ``value``.
    """
    doc = F.col("doc")
    mentioned = F.filter(F.array(*[F.when(mentions_any(J.string_at(doc, "$.text"), [t]), F.lit(t)) for t in terms]),
                         lambda t: t.isNotNull())
    found = with_doc(documents).select(
        created_day(J.string_at(doc, "$.created_at")).alias("day"), F.explode(mentioned).alias("term"),
        J.integer_at(doc, "$.user.id").alias("author"), J.boolean_at(doc, "$.is_retweet").alias("retweet"))
    return found.where(F.col("day").isNotNull()).groupBy("day", "term").agg(
        F.count("*").alias("posts"), F.count_distinct("author").alias("authors"),
        F.count_if("retweet").alias("retweets"))
