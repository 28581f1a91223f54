"""Similarity join, benchmark overlap, personal data, toxicity and language model against plain Python versions."""

import math
import os
import re
import subprocess
import sys
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import contamination, language_model, personal_data, set_join, text, toxicity
from tests.llm.helpers import ODD_TEXTS, documents, edited, lower, random_text, rng, words


def shingles(t, size):
    w = words(t)
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def linked_components(sets, percent):
    """Smallest position reachable by links, by comparing all pairs."""
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(x) for x in range(len(sets))]


def test_words_of_odd_texts():
    texts = pa.array([t or "" for t in ODD_TEXTS], pa.large_string())
    found, counts = text.words(texts)
    assert found.to_pylist() == [w for t in ODD_TEXTS for w in words(t)]
    assert counts.tolist() == [len(words(t)) for t in ODD_TEXTS]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_sets_match_all_pairs(spark, size, percent):
    r, texts = rng(), list(ODD_TEXTS) + ["A b", ""]
    base = random_text(r, 150)
    texts += [base] * 5 + [edited(r, base, r.randint(1, 6)) for _ in range(60)]  # a hot group of copies
    chain = random_text(r, 300)
    for _ in range(12):  # each near the last, the ends apart
        chain = edited(r, chain, 3)
        texts.append(chain)
    texts += [" ".join(random_text(r, n).split()) for n in (9, 10, 11, 40)] + [random_text(r, 12_000)]
    texts += [" ".join(base.split()[:n]) for n in (120, 136, 140, 149)]  # cut short, alike among themselves
    want = linked_components([shingles(t, size) for t in texts], percent)
    got = {x.doc_id: (x.n_shingles, x.component_id)
           for x in set_join.components_of_similar(documents(spark, texts), size, percent).collect()}
    assert got == {i: (len(shingles(t, size)), c) for i, (t, c) in enumerate(zip(texts, want, strict=True))}
    assert len(set(want)) < len(texts) - 30


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n, more in [(0, 5), (40, 3), (250, 20), (1000, 60), (5000, 2)]:
        shared, own = (rng.integers(0, 1 << 63, k).astype(np.uint64) for k in (n, more))
        a, b = set_join.parity_sketch(shared), set_join.parity_sketch(np.append(shared, own))
        assert 0 < set_join.least_difference(a, b) <= more
    other = set_join.parity_sketch(rng.integers(0, 1 << 63, 5000).astype(np.uint64))
    assert set_join.least_difference(b, other) > 3000  # of about 10,000


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_more_lists_than_they_leave(percent):
    rng, classes = np.random.default_rng(4), set_join.Classes(percent)
    for n in [*range(4, 60), *range(60, 3000, 97)]:
        most = n * (100 - percent) // percent
        for less in (0, most // 2, most):  # shingles of the first set that the second lacks
            shared = rng.integers(0, 1 << 63, n - less).astype(np.uint64) * np.uint64(2)
            added = (100 * (n - less) // percent) - n
            if added < 0:
                continue
            a, b = (np.unique(np.append(shared, rng.integers(0, 1 << 63, k).astype(np.uint64))) for k in (less, added))
            common = set(set_join.signatures(a, classes).tolist()) & set(set_join.signatures(b, classes).tolist())
            left = np.maximum(set_join.surplus(a, classes), set_join.surplus(b, classes))
            assert less + added == 0 or any(sum(x % 2 == k for x in common) > left[k] for k in (0, 1))


def test_common_line_and_near_copies_make_few_comparisons(spark, monkeypatch):
    r, frames, stored = rng(5), {}, set_join.stored
    monkeypatch.setattr(set_join, "stored", lambda df, name: frames.setdefault(name, stored(df, name)))
    line = random_text(r, 40, 10**6)
    texts = [f"{random_text(r, 160, 10**6)} {line}" for _ in range(300)]
    assert {x.component_id for x in set_join.components_of_similar(documents(spark, texts), 5, 80).collect()} == {*range(300)}
    groups = frames["groups"].groupBy("group").count()
    assert groups.selectExpr("coalesce(sum(count * count), 0)").first()[0] < 300 * 300 / 4


def test_worker_returns_memory_after_its_last_texts():
    code = """
import re
import pyarrow as pa
from ledgerline.llm.text import chunks
def used():
    return int(re.search(r"Pss_Anon: +([0-9]+)", open("/proc/self/smaps_rollup").read())[1]) / 1024
before, kept = used(), []
batches = (pa.record_batch([pa.array([f"{i} " * 400 for i in range(1000, 2000)])], ["text"]) for _ in range(40))
for _, texts in chunks(batches):
    kept += texts.to_pylist()
    if len(kept) == 40_000:
        kept = kept[-1:]
print(used() - before)
"""
    if not os.path.exists("/proc/self/smaps_rollup"):
        pytest.skip("the system doesn't tell a process's memory")
    said = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert float(said.stdout) < 40


def test_one_of_each_keeps_columns_and_clean_rows(spark):
    r = rng(2)
    base = random_text(r, 200)
    docs = documents(spark, [base, edited(r, base, 2), random_text(r, 200), None, ""])
    kept = set_join.one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == [0, 2, 3, 4]
    assert set_join.one_of_each(docs.where("doc_id < 0")).count() == 0


def overlap(t, items, window=10):
    def split(s):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(s))
    w, hit, found = split(t), set(), set()
    for item, content in items:
        test = split(content)
        n = min(window, len(test))
        strings = {tuple(test[k:k + n]) for k in range(len(test) - n + 1)} if n else set()
        for k in range(len(w) - n + 1):
            if n and tuple(w[k:k + n]) in strings:
                hit |= set(range(k, k + n))
                found |= {str(item)} - {"None"}
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [50_000_000, 400])
def test_benchmark_overlap_matches_a_plain_search(spark, block_chars):
    r = rng(3)
    items = [(i, random_text(r, n, 30)) for i, n in enumerate([30, 12, 10, 9, 3, 2, 1, 25])]
    items += [(90, None), (91, ""), (92, items[0][1]), (None, random_text(r, 15)), (93, "Q! " * 14)]
    texts = list(ODD_TEXTS) + [random_text(r, n, 30) for n in (5, 50, 900)]
    texts += [f"{random_text(r, 600)} {c}, {random_text(r, 8)}" for _, c in items] + [items[0][1].upper()] * 3
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {x.doc_id: (x.n_words, x.n_hit, x["items"])
           for x in contamination.occurrences(documents(spark, texts), table, block_chars=block_chars).collect()}
    want = {i: overlap(t, items) for i, t in enumerate(texts)}
    assert got == want
    clean = contamination.without_contaminated(documents(spark, texts), table, block_chars=block_chars)
    assert {x.doc_id for x in clean.collect()} == {i for i, w in want.items() if not w[1]}
    assert contamination.occurrences(documents(spark, texts), table.limit(0)).where("n_hit > 0").count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(t):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        checks = sum(int(c) * (1 + k % 2) - 9 * (int(c) * (1 + k % 2) > 9) for k, c in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
                "card": 13 <= len(digits) <= 19 and checks % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PLAIN.items() for m in re.finditer(p, t or "")
            if valid(kind, m[0])]


#: Addresses and numbers made up for the tests; 4242424242424242 passes the card check.
PRIVATE = ["a@b.c_d@e.f x@y a.b@c-d.e..f", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 " + "1" * 6000,
           "4242424242424242 4242 4242-4242 4242 4242424242424243", "+1 (212) 555-0100+49 30 1234567 +12",
           "é😀 " + "ab.c" * 3000 + "@x.yz 12-34 @ +"]


def test_base_spans_match_plain_patterns(spark):
    texts = PRIVATE + list(ODD_TEXTS) + PRIVATE[:1]
    found = personal_data.find(documents(spark, texts)).withColumn("base", personal_data.as_text("base"))
    assert {x.doc_id: x.base for x in found.collect()} == {i: ",".join(plain_spans(t)) for i, t in enumerate(texts)}


def test_contexts_reveal_identifiers_and_masks_cover_them(spark):
    taught = [f"w{i} please call me at +1 212 555 {1000 + i} w{i}" for i in range(8)]
    docs = documents(spark, taught + ["so call me at 555-2281-33 ok", "version 555-2281-33 ok", None, "x@y.zz é"])
    found = {x.doc_id: x.s for x in personal_data.find(docs).select(
        "doc_id", personal_data.as_text("spans").alias("s")).collect()}
    assert found[8] == "phone:14:25" and found[9] == "" and found[11] == "email:0:6"
    masked = {x.doc_id: x.text for x in personal_data.masked(docs).collect()}
    assert masked[8] == "so call me at [PHONE] ok" and masked[9] == "version 555-2281-33 ok"
    assert masked[10] is None and masked[11] == "[EMAIL] é" and masked[0] == "w0 please call me at [PHONE] w0"
    assert personal_data.masked(docs.limit(0)).columns == docs.columns
    assert personal_data.find(docs.limit(0)).count() == 0


def test_a_text_with_many_numbers_takes_seconds(spark):
    # Made-up numbers, every tenth with a country code.
    numbers = [f"+1 212 555 {i:04}" if i % 10 == 0 else f"n{i}" for i in range(60_000)]
    text = "é, ".join(numbers)
    docs = documents(spark, [text])
    began = time.monotonic()
    assert personal_data.find(docs).select(personal_data.as_text("base")).first()[0] == ",".join(plain_spans(text))
    assert personal_data.masked(docs).first().text == re.sub(r"\+1 212 555 \d+", "[PHONE]", text)
    assert time.monotonic() - began < 60


def test_marks_and_prefixes_do_not_hide_identifiers(spark):
    # Made-up numbers and addresses; the context is taught by numbers with a country code.
    taught = [f"w{i} please call me at +1 212 555 {1000 + i} w{i}" for i in range(12)]
    taught += [f"w{i} the host is 10.0.0.{i} w{i}" for i in range(12)]
    cases = {"call me at 555 123 4567, thanks": "call me at [PHONE], thanks",
             "call me at (tel:555-123-4568)": "call me at (tel:[PHONE])",
             "call me at Tel.:555-123-4569!": "call me at Tel.:[PHONE]!",
             "call me at (555) 123-4570.": "call me at [PHONE].",
             "call me at \"555 123 4571\"; 20 of us": "call me at \"[PHONE]\"; 20 of us",
             "call me at 555-123-4572,thanks": "call me at [PHONE],thanks",
             "call me at 555 123 4573. 12 came": "call me at [PHONE]. 12 came",
             "the host is 10-0-0-77, ok": "the host is [IP], ok",
             "call me at sku5551234574, ok": "call me at sku5551234574, ok",
             "version 555 123 4575, ok": "version 555 123 4575, ok", "call me at @, (@) +": "call me at @, (@) +"}
    masked = {x.doc_id: x.text for x in personal_data.masked(documents(spark, taught + list(cases))).collect()}
    assert [masked[len(taught) + i] for i in range(len(cases))] == list(cases.values())


def test_toxicity_on_held_out_texts(spark):
    r = rng(4)
    rude = ["blockhead", "nitwit", "dunderhead"]  # stand-ins for insults
    texts, toxic = [], []
    for i in range(400):
        t = random_text(r, r.randint(5, 200)).split()
        if i % 4 == 0:
            for _ in range(2):
                t.insert(r.randrange(len(t)), r.choice(rude))
        texts.append(" ".join(t))
        toxic.append(int(i % 4 == 0))
    docs = documents(spark, texts + list(ODD_TEXTS))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic[:300])] + [(0, 1), (None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {x.doc_id: x.score for x in toxicity.score(docs, model).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(toxic[i]) for i in range(300, 400))
    assert right >= 97
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    empty = toxicity.fit(docs, labels.limit(0))
    assert toxicity.without_toxic(docs, empty).count() == docs.count()


def test_language_model_counts_and_gain(spark):
    r = rng(5)
    # Two vocabularies that don't mix: the context tells which words follow.
    texts = [random_text(r, 80).replace("w", "u" if i % 2 else "w") for i in range(300)] + list(ODD_TEXTS)
    docs = documents(spark, texts)
    got = {x.doc_id: x for x in language_model.score(docs, docs.where("doc_id < 250"), table_words=60).collect()}
    split = [words(t) + [None] for t in texts]
    counts = Counter(w for t in split[:250] for w in t)
    total = sum(counts.values())
    every = total + 0.1 * (len(counts) + 1)
    for i, t in enumerate(split):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(c in counts for c in t), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.1) / every) for w in t), abs_tol=1e-6)
    assert sum(got[i].score - got[i].base_score for i in range(250, 300)) > 0
    assert language_model.score(docs, docs.limit(0)).where("n_known > 0").count() == 0


@pytest.mark.parametrize("width", [32, 45])
def test_model_probabilities_sum_to_one(width):
    r, shape = np.random.default_rng(0), language_model.Shape(width)
    share = r.dirichlet(np.ones(shape.outcomes))
    model = language_model.Model(shape, np.log(shape.by_class(share)).astype(np.float32))
    outcomes = r.integers(0, shape.outcomes, 5000)
    features = shape.features(outcomes, np.array([5000]))
    model.descend(features, outcomes, np.zeros(len(model.weights), np.float32))
    same = np.repeat(features[:, 7:8], shape.outcomes, axis=1)
    assert math.isclose(np.exp(model.log_probability(same, np.arange(shape.outcomes))).sum(), 1, rel_tol=1e-4)


def test_model_grows_with_the_words():
    shapes = [language_model.Shape.fitting(10 ** k) for k in range(5, 11)]
    sizes = [(x.outcomes, x.rows * x.width * 4) for x in shapes]
    assert sizes == sorted(sizes) and sizes[0][0] == 1024
    assert sizes[-1][0] > 17_000 and sizes[-1][1] < 420_000_000


def test_a_model_with_more_outcomes_learns_more(spark, monkeypatch):
    # Words come in fixed pairs, too many of them for the smallest model to know each.
    r = rng(11)
    texts = [" ".join(f"a{k} b{k}" for k in (r.randrange(800) for _ in range(1000))) for _ in range(400)]
    docs, gains = documents(spark, texts), []
    for width in (32, 48):
        monkeypatch.setattr(language_model.Shape, "fitting", classmethod(lambda cls, _, width=width: cls(width)))
        rows = language_model.score(docs, docs.where("doc_id < 350")).where("doc_id >= 350").collect()
        gains.append(sum(x.score - x.base_score for x in rows) / sum(x.n_tokens for x in rows))
    assert gains[1] > gains[0] > 0


def test_components_of_a_path_and_a_star(spark):
    from ledgerline.llm.graph import components
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(3, 3), (60, 61), (61, 60)]
    got = defaultdict(set)
    for x in components(spark.createDataFrame(edges, "a long, b long")).collect():
        got[x.component].add(x.node)
    assert got == {100: set(range(100, 141)), 7: {7, *range(10, 60)}, 60: {60, 61}}
