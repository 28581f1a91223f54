"""Archives, token shards, packed sequences, chats and embeddings: exact round trips and brute force."""

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm import chat, near_vectors, packing, token_files, warc
from tests.llm.helpers import ODD_TEXTS, documents, random_text, rng, tokenizer


def test_archives_round_trip(spark):
    r = rng()
    same = random_text(r, 300)
    rows = [(i, f"http://example.com/{i} x", f"<p>{random_text(r, 200)}\r\n\r\n</p>") for i in range(60)]
    rows += [(100 + i, None, same) for i in range(20)] + [(200, "", None), (201, "é\nx", ""), (100, "again", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    archives = warc.write_archives(pages, file_bytes=8_000)
    assert archives.count() > 2 and archives.agg({"records": "sum"}).first()[0] == len(rows)
    got = warc.read_archives(archives).collect()
    first = {}
    for page, _, html in sorted(rows, key=lambda x: x[0]):
        first.setdefault(html or "", page)
    want = sorted((page, len((html or "").encode()),
                   base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                   first[html or ""] if first[html or ""] != page else -1) for page, _, html in rows)
    assert sorted((x.page_id, x.payload_bytes, x.payload_digest, -1 if x.refers_to is None else x.refers_to)
                  for x in got) == want
    texts = {page: (html or "").encode() for page, _, html in rows}
    assert all(bytes(x.payload) == texts[x.page_id] for x in got if x.record_type == "response")
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_revisits_of_a_frequent_payload_travel_without_it(spark, monkeypatch):
    monkeypatch.setattr(warc, "FREQUENT", 1)
    rows = [(i, f"u{i}", b"same") for i in range(5, 400)] + [(None, "x", b"same"), (2, "y", b"two"), (1, "z", b"two")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(3)
    got = {x.url: x for x in warc._with_first_pages(pages).collect()}
    assert len(got) == len(rows) and all(x["size"] == len(p) for (_, u, p) in rows for x in [got[u]])
    assert [u for u, x in got.items() if x.refers_to is None and x.payload] == [
        u for u in got if u in ("u5", "z")]
    assert all(x.refers_to == 5 and x.payload is None for u, x in got.items() if u not in ("u5", "y", "z"))
    assert got["y"].refers_to == 1


def test_archive_starts_with_its_dictionary(spark):
    r = rng(1)
    pages = spark.createDataFrame([(i, None, f"<html><body>{random_text(r, 150)}") for i in range(300)],
                                  "page_id long, url string, html string").coalesce(1)
    path = warc.write_archives(pages).first().path
    with open(path.removeprefix("file:"), "rb") as file:
        data = file.read()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    end = 8 + int.from_bytes(data[4:8], "little")
    trained = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:end]))
    record = zstandard.ZstdDecompressor(dict_data=trained).decompressobj().decompress(data[end:])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(0).zipf(1.3, 5000).clip(max=3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.all() == ids).all()
    at = np.array([0, 17, 511, 512, 4999])
    assert (matrix.access(at) == ids[at]).all()
    for value in (1, 2, 77, 2999, 5000):
        assert matrix.places(value).tolist() == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == (ids == value).sum()
        assert matrix.count(value, 1234) == (ids[:1234] == value).sum()
    for few in ([], [0], [5] * 1025):
        assert token_files.WaveletMatrix.build(np.array(few, np.uint32)).all().tolist() == few


def encoded(path, texts, end):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(path)
    return [e.ids + [end] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_token_shards_round_trip(spark):
    path, r = tokenizer("word_bpe_49k.json"), rng(2)
    texts = list(ODD_TEXTS) + [random_text(r, r.randint(1, 400)) for _ in range(80)]
    shards = token_files.write_shards(documents(spark, texts, 50), path, 2, shard_tokens=3000)
    assert shards.count() > 3
    got = token_files.read_documents(shards).orderBy("start").collect()
    want = encoded(path, texts, 2)
    assert [np.frombuffer(x.ids, "<u4").tolist() for x in got] == want
    assert [x.doc_id for x in got] == [50 + i for i in range(len(texts))]
    assert [x.start for x in got] == np.cumsum([0] + [len(x) for x in want[:-1]]).tolist()
    assert token_files.read_documents(token_files.write_shards(documents(spark, texts).limit(0), path, 2)).count() == 0


@pytest.mark.parametrize("limits,prompt", [(packing.Limits(), None), (packing.Limits(256, 5, 100), "prompt"),
                                           (packing.Limits(64, 2, 64), None)])
def test_packed_sequences_hold_each_token_once(spark, limits, prompt):
    path, r = tokenizer("byte_bpe_50k.json"), rng(3)
    texts = list(ODD_TEXTS) + [random_text(r, r.randint(1, 700)) for _ in range(300)]
    docs = documents(spark, texts)
    asked = [""] * len(texts)
    if prompt:
        docs = docs.selectExpr("*", "concat('ask ', doc_id) as prompt")
        asked = [f"ask {i}" for i in range(len(texts))]
    want = [a[:-1] * bool(prompt) + b for a, b in zip(encoded(path, asked, 1), encoded(path, texts, 1), strict=True)]
    free = [len(a) - 1 if prompt else 0 for a in encoded(path, asked, 1)]
    sequences, got = defaultdict(list), defaultdict(dict)
    for x in packing.pack(docs, path, 1, limits, prompt=prompt).collect():
        assert x.doc_tokens == len(want[x.doc_id]) and x.length * 4 == len(x.ids)
        sequences[x.sequence_id].append(x)
        got[x.doc_id][x.start] = np.frombuffer(x.ids, "<u4").tolist()
    assert {i: sum((d[k] for k in sorted(d)), []) for i, d in got.items()} == dict(enumerate(want))
    for pieces in sequences.values():
        pieces.sort(key=lambda x: x.offset)
        assert [x.offset for x in pieces] == np.cumsum([0] + [x.length for x in pieces[:-1]]).tolist()
        size = sum(x.length for x in pieces)
        assert size <= limits.tokens and size & (size - 1) == 0 and len(pieces) <= limits.segments
        loss = sum(max(0, x.start + x.length - max(x.start, free[x.doc_id])) for x in pieces)
        assert loss <= limits.loss_tokens


#: Made-up turns, some with the template's own strings.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "### User: \\</turn>"), (1, 2, "tool", "\n</turn>\n x\\"),
         (2, 0, None, None), (2, None, "assistant", "é😀"), (2, 1, "assistant", "\\\\### Turn: "), (None, 0, "user", " a "),
         (3, 0, "assistant", "same"), (3, 0, "assistant", "same"),
         (5, 0, "a\nb\\n</turn>\\", "c"), (5, 1, "assistant", "d <|endoftext|>"), (4, 0, "system", "x" * 3000)]


def test_chats_come_back_from_ids_and_masks(spark):
    path = tokenizer("byte_bpe_50k.json")
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    got = {x.conv_id: x for x in chat.summarise(chat.format_turns(turns, path), path).collect()}
    groups = defaultdict(list)
    for conv, turn, role, text in TURNS:
        groups[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(groups)
    for conv, rows in groups.items():
        rows.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        learnt = "".join(text for _, role, text in rows if role == "assistant")
        x = got[conv]
        assert (x.n_turns, x.turns_sha256) == (len(rows), hashlib.sha256(whole.encode()).hexdigest())
        assert (x.loss_chars, x.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.summarise(chat.format_turns(turns.limit(0), path), path).count() == 0


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        x = list(r.standard_normal((150, 16)))
        x += [x[0] + 0.08 * r.standard_normal(16) for _ in range(60)]  # a dense group
        x += [x[k] + 0.02 * r.standard_normal(16) for k in range(1, 40)] + [x[3]] * 5
        rows += [([float(v) for v in row], label) for row in x]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(v, 0) for v in odd] + [(rows[0][0], None)] * 2
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int").repartition(4)
    got = {x.vec_id: x for x in near_vectors.near_duplicates(table).collect()}
    links, root = defaultdict(set), list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def unit(v):
        usable = v is not None and None not in v and any(v) and np.isfinite(v).all()
        return np.array(v) / np.linalg.norm(v) if usable else None
    units = [unit(v) for v, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            fit = units[a] is not None and units[b] is not None and rows[a][1] == rows[b][1] is not None
            if fit and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98:
                links[a].add(b)
                links[b].add(a)
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    right = sum((got[i].n_links, got[i].component_id) == (len(links[i]), find(i)) for i in range(len(rows)))
    assert len(got) == len(rows) and right >= 0.97 * len(rows)
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_a_large_group_does_not_hide_lost_pairs(spark):
    r = np.random.default_rng(5)
    x = r.standard_normal((2400, 32))
    x[:300] = x[0] + 0.01 * r.standard_normal((300, 32))
    x[300:400] = x[400:500] + 0.01 * r.standard_normal((100, 32))
    vectors = spark.createDataFrame([(i, 0, 32, row.tolist()) for i, row in enumerate(x)],
                                    "node long, label int, size int, vector array<double>")
    group = spark.createDataFrame([(i, 0) for i in range(300)], "node long, component long")
    assert near_vectors._recall(vectors, group, 0.98) == pytest.approx(0.6, abs=0.1)
    # Only pairs are left, none of them within a component.
    few = spark.createDataFrame([(300, 300)], "node long, component long")
    assert near_vectors._recall(vectors.where("node >= 300"), few, 0.98) == 0


def test_rare_links_that_were_found_need_no_comparison_of_all_pairs(spark, monkeypatch):
    def never(*_):
        raise AssertionError("compares all pairs")
    monkeypatch.setattr(near_vectors, "_missed", never)
    r = np.random.default_rng(8)
    x = r.standard_normal((18_000, 24))
    x[:50] = x[50:100] + 0.02 * r.standard_normal((50, 24))
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int").repartition(8)
    got = {row.vec_id: row.component_id for row in near_vectors.near_duplicates(table).where("n_links > 0").collect()}
    assert got == {i: i % 50 for i in range(100)}


def test_rare_links_that_were_missed_fail_the_audit(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "AUDITED", 8)
    monkeypatch.setattr(near_vectors, "MOST_AUDITED", 16)  # of 3000: hardly any of them has a link
    r = np.random.default_rng(9)
    x = r.standard_normal((3000, 24))
    x[:20] = x[20:40] + 0.02 * r.standard_normal((20, 24))
    vectors = spark.createDataFrame([(i, 0, 24, row.tolist()) for i, row in enumerate(x)],
                                    "node long, label int, size int, vector array<double>")
    half = spark.createDataFrame([(i + k, i) for i in range(10) for k in (0, 20)], "node long, component long")
    assert near_vectors._recall(vectors, half, 0.98) == pytest.approx(0.5, abs=0.1)
    every = spark.createDataFrame([(i + k, i) for i in range(20) for k in (0, 20)], "node long, component long")
    assert near_vectors._recall(vectors, every, 0.98) == 1


def test_links_that_the_search_cannot_find_are_found_in_blocks(spark, monkeypatch):
    for name, value in {"PROJECTIONS": 1, "_NEAR": 1, "MOST_AUDITS": 1, "_WIDE": 500}.items():
        monkeypatch.setattr(near_vectors, name, value)
    r = np.random.default_rng(6)
    x = r.standard_normal((1500, 32))
    x[:150] = x[0] + 0.01 * r.standard_normal((150, 32))
    x[200:400] = x[400:600] + 0.1 * r.standard_normal((200, 32))
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = {row.vec_id: row.n_links for row in near_vectors.near_duplicates(table).collect()}
    assert [got[i] for i in range(len(x))] == want.tolist()


def test_cells_grow_in_number_with_the_vectors_of_a_label(spark):
    labels = spark.range(9000).selectExpr("id", "if(id < 50, 1, if(id < 1000, 2, 3)) label", "4 size")
    bits = near_vectors._per_kind(labels, "bits", F.ceil(F.log2(F.col("n") / near_vectors._CELL)))
    assert {(x.label, x.bits) for x in bits.collect()} == {(1, 0), (2, 4), (3, 7)}
