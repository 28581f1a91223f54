"""Finds and masks personal data by patterns and by bootstrapped contexts.

Base patterns find email addresses, IP addresses, payment cards and phone
numbers. These seeds then teach contexts: the words around an identifier are
lexical patterns, and a graph links each pattern with the identifiers it
surrounds. Scores pass back and forth over the graph: a pattern scores by the
share of known identifiers of a kind among all that it surrounds, an unknown
identifier by its best pattern. Identifiers in contexts of high confidence are
found as well if they look like the kind, say a phone number without country
code after "call me at".

Everything is built from column expressions. Hot contexts are summed before
the shuffle, and only identifiers and their contexts are shuffled, no texts.

Defined results: spans count code points, end exclusive, in the order of
KINDS, then start. A null or empty text has none. Repeated rows get equal
spans. Base spans always stay; found ones never overlap them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.files import stored

KINDS = ["email", "ip", "card", "phone"]

# Each match starts where a run of its first characters starts or where the last match ended,
# which any leftmost match does anyway; so a long run is passed once, not once per character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words with a digit or an at sign, joined with following ones that start with a digit, up to a mark that ends a clause.
_IDENTIFIER = r"(?:(?<!\S)|\G)[^\s0-9@]*+[0-9@]\S*+(?:(?<![.,;:!?])\x20[^\s0-9\p{L}]*+[0-9]\S*+)*+"
#: Such words in two parts: marks and prefixes like "tel:", then the identifier, without what follows it.
_PARTS = (r"(?s)^((?:[^\p{L}\p{N}@]*+(?:\p{L}++(?:\.?[:=#]++|\.(?=[+(]?[0-9][^@]*+$)))++)?+[^\p{L}\p{N}@]*?)"
          r"(?=[\p{L}\p{N}@]|\+\(?[0-9]|\(\+?[0-9]++\).*[0-9])"
          r"(.*[0-9@][\p{L}\p{N}._%+-]*(?<=[\p{L}\p{N}@]))")
#: What an identifier found by its context must look like.
_LOOKS_LIKE = {
    "email": r"^\S+@\S+$",
    "ip": r"^[0-9]+([.:-][0-9]+){3}$",
    "card": r"^([0-9][\x20.-]?){12,19}$",
    "phone": r"^[(+]?([0-9][\x20()./-]{0,2}){7,15}$",
}

ROUNDS = 3
#: Score from which a context's identifiers are taken, and the weight of doubt: a context needs four seeds to reach it.
CONFIDENCE = 0.8

_BLOCK = 128


def _once(value: Column, use) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(numbers: Column, merge) -> Column:
    """For each number, all those before it merged, say summed up; 0 for the first.

    Folds copy what they have gathered at each step, so they run over blocks,
    which keeps the time of long arrays in proportion.
    """
    def running(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("now"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(block, start, lambda s, x: F.struct(
            merge(s.now, x).alias("now"), F.concat(s.all, F.array(s.now)).alias("all")), lambda s: s.all)

    def cut(all_numbers: Column) -> Column:
        count = F.floor(F.size(all_numbers) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), count), lambda k: F.slice(all_numbers, k * _BLOCK + 1, _BLOCK))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        return F.flatten(F.zip_with(blocks, running(totals, F.lit(0)), running))

    return _once(_once(numbers, cut), joined)


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places and the text between them."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    found = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, b: F.struct(v.alias("v"), b.alias("b")))
    found = F.zip_with(found, F.slice(between, 2, F.size(values)),
                       lambda x, a: F.struct(x.v.alias("v"), x.b.alias("b"), a.alias("a")))

    def place(x: Column, before: Column) -> Column:
        start = before + F.length(x.b)
        return F.struct(start.alias("start"), (start + F.length(x.v)).alias("end"), x.v.alias("value"),
                        x.b.alias("before"), x.a.alias("after"))

    def placed(matches: Column) -> Column:
        sizes = F.transform(matches, lambda x: F.length(x.b) + F.length(x.v))
        return F.zip_with(matches, _before(sizes, lambda a, b: a + b), place)

    return _once(found, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check of payment card numbers."""
    def add(total: Column, k: Column) -> Column:
        d = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
            "card": F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False),
            "phone": n.between(9, 15)}[kind]


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end) that the base patterns find; kind is the place in KINDS."""
    def of(rank: int, kind: str) -> Column:
        spans = F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s.value))
        return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("kind"), s.start.alias("start"),
                                                     s.end.alias("end")))
    found = F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS)))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>"))


def _identifiers(text: Column) -> Column:
    """Identifiers with the two words before them and the one after."""
    def part(s: Column, number: int) -> Column:
        return F.regexp_extract(s.value, _PARTS, number)

    found = F.transform(_matches(text, _IDENTIFIER), lambda s: F.struct(
        (s.start + F.length(part(s, 1))).alias("start"),
        (s.start + F.length(part(s, 1)) + F.length(part(s, 2))).alias("end"), part(s, 2).alias("value"),
        # Reversed, the last words are the first, which are found without a search.
        F.lower(F.reverse(F.regexp_extract(F.reverse(s.before), r"^\s*+(\S++(?:\s++\S++)?)", 1))).alias("before"),
        F.lower(F.regexp_extract(s.after, r"^\s*+(\S++)", 1)).alias("after")))
    return F.when(text.rlike("[0-9@]"), found)


def _key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _with_known(found: DataFrame) -> DataFrame:
    """Each identifier with the kinds of the base spans that it overlaps.

    Spans of a kind don't overlap each other, so of those that start before an
    identifier's end, the last one also ends last.
    """
    identifiers = found.select("key", F.explode("identifiers").alias("i")).select(
        "key", F.col("i.end").alias("place"), F.lit(-1).alias("kind"), F.lit(None).cast("int").alias("to"), "i")
    spans = found.select("key", F.explode("base").alias("s")).select(
        "key", F.col("s.start").alias("place"), "s.kind", F.col("s.end").alias("to"),
        F.lit(None).cast(identifiers.schema["i"].dataType).alias("i"))
    so_far = Window.partitionBy("key").orderBy("place", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ends = [F.max(F.when(F.col("kind") == rank, F.col("to"))).over(so_far).alias(kind)
            for rank, kind in enumerate(KINDS)]
    known = F.array_compact(F.array(*(F.when(F.col(kind) > F.col("i.start"), rank)
                                      for rank, kind in enumerate(KINDS))))
    return (identifiers.unionByName(spans).select("*", *ends).where(F.col("i").isNotNull())
            .select("key", "i.*", known.alias("known")))


def discover(found: DataFrame, confidence: float = CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """Identifiers that contexts reveal: key and spans, one row per text that has some.

    found has key, base (spans) and identifiers of each text.
    """
    single = _with_known(found)
    contexts = F.array(F.concat(F.lit("before "), F.col("before")),
                       F.concat_ws(" ", F.lit("around"), F.element_at(F.split("before", r"\s+"), -1), F.col("after")))
    single = stored(single.withColumn("contexts", contexts).drop("before", "after"), "identifiers")
    edges = single.select(F.explode("contexts").alias("context"), "value", "known").distinct()
    # A context's members, whether known or not.
    members = edges.groupBy("context").agg(F.approx_count_distinct("value", 0.02).alias("members"))
    seeds = single.select("value", F.explode("known").alias("kind")).distinct().withColumn("score", F.lit(1.0))
    pairs = edges.select("context", "value").distinct()
    scores = seeds
    for _ in range(rounds):
        patterns = (pairs.join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("sum"))
                    .join(members, "context")
                    .select("context", "kind", F.least(F.lit(1.0), F.col("sum") / (F.col("members") + 1)).alias("trust"))
                    .where(F.col("trust") >= confidence / 2))
        patterns = stored(patterns, "contexts")
        taught = pairs.join(patterns, "context").groupBy("value", "kind").agg(F.max("trust").alias("score"))
        scores = taught.unionByName(seeds).groupBy("value", "kind").agg(F.max("score").alias("score"))
    looks = F.coalesce(*(F.when(F.col("kind") == rank, F.col("value").rlike(_LOOKS_LIKE[kind]))
                         for rank, kind in enumerate(KINDS)))
    unknown = single.where(F.size("known") == 0).select("key", "start", "end", "value",
                                                        F.explode("contexts").alias("context"))
    hits = unknown.join(patterns.where(F.col("trust") >= confidence), "context").where(looks)
    best = hits.groupBy("key", "start", "end").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    return best.groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, base (spans of the base patterns) and spans (all spans)."""
    texts = F.coalesce(docs[text], F.lit(""))
    found = stored(docs.select(docs[doc_id].alias("doc_id"), _key(docs[doc_id], texts).alias("key"),
                               base_spans(texts).alias("base"), _identifiers(texts).alias("identifiers")),
                   "personal-data")
    return (found.drop("identifiers").join(discover(found), "key", "left")
            .select("doc_id", "base", _all("base", "more").alias("spans")))


def _all(base: str, more: str) -> Column:
    return F.when(F.col(more).isNull(), F.col(base)).otherwise(F.array_sort(F.concat(base, more)))


def count(spans: str, kind: str) -> Column:
    """The number of spans of a kind."""
    rank = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s.kind == rank)).cast("long")


def as_text(spans: str) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)),
                        ",")


def masked(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, with each found span replaced by its kind in brackets."""
    texts = F.coalesce(docs[text], F.lit(""))
    found = stored(docs.select(_key(docs[doc_id], texts).alias("key"), base_spans(texts).alias("base"),
                               _identifiers(texts).alias("identifiers")).where(F.size("identifiers") > 0)
                   .dropDuplicates(["key"]), "personal-data")
    spans = found.select("key", "base").join(discover(found), "key", "left").select(
        F.col("key").alias("_key"), F.sort_array(F.transform(_all("base", "more"), lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))).alias("_spans"))
    spans = spans.where(F.size("_spans") > 0)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def clean(chars: Column) -> Column:
        def replace(s: Column, at: Column) -> Column:
            kept = F.array_join(F.slice(chars, at + 1, F.greatest(s.start - at, F.lit(0))), "")
            return F.when(s.end <= at, F.lit("")).otherwise(F.concat(kept, F.element_at(names, s.kind + 1)))

        ends = F.transform("_spans", lambda s: s.end)
        return F.concat(F.array_join(F.zip_with("_spans", _before(ends, lambda a, b: F.greatest(a, b)), replace), ""),
                        F.array_join(F.slice(chars, F.array_max(ends) + 1, F.size(chars)), ""))

    joined = docs.withColumn("_key", _key(docs[doc_id], texts)).join(spans, "_key", "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(
        _once(F.split(text, ""), clean))).select(*docs.columns)
