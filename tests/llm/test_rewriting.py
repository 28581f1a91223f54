"""Fill-in-middle texts, quality rules and repaired conversations against plain Python versions."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import fill_middle, quality, repair
from tests.llm.helpers import ODD_TEXTS, documents, random_text, rng


@pytest.mark.parametrize("most", [3, fill_middle.MOST_UNITS])
def test_units_end_where_a_plain_search_ends_them(monkeypatch, most):
    monkeypatch.setattr(fill_middle, "_UNITS", fill_middle.regex.compile(r"([A-Za-z]+|[^A-Za-z]){0,%d}" % most))
    for text in ODD_TEXTS:
        assert fill_middle.unit_ends(text or "") == [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text or "")]


def test_fill_in_middle_texts(spark):
    texts = [*ODD_TEXTS, "<P", "a <S> b", "x<M>", "<<S", *(random_text(rng(i), 30) for i in range(300))]
    rows = fill_middle.rearrange(documents(spark, texts)).withColumn(
        "restored", fill_middle.restored(F.col("form"), F.col("text"))).collect()
    assert len(rows) == len(texts)
    forms = defaultdict(int)
    for row in rows:
        text = texts[row.doc_id] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        plain = not text or re.search("<[PSM]>", text) or h3 % 100 >= 90
        form = "plain" if plain else "spm" if h4 % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (row.n, row.form, row.text, row.restored) == (len(units), form, want, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        forms[form] += 1
    assert len(forms) == 3 and fill_middle.rearrange(documents(spark, texts).limit(0)).count() == 0


def repeated(words, window=5):
    at = defaultdict(list)
    for i in range(len(words) - window + 1):
        at[tuple(words[i:i + window])].append(i)
    return len({i + k for found in at.values() if len(found) > 1 for i in found for k in range(window)})


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_documents(spark):
    """Documents of two hosts; one host repeats a menu and, in some, little else."""
    r, rows = rng(2), []
    menu = "Home  News 12 Contact and all the other pages of this site\n"
    for i in range(60):
        body = "\n".join(random_text(r, 15, 5000) for _ in range(1 if i % 6 == 0 else 3))
        rows.append((menu.upper().replace("12", str(i % 9)) + body if i % 2 else menu + body[:40], "a"))
    rows += [(menu + random_text(r, 20, 5000), "b") for _ in range(4)]  # too few for the limit
    rows += [(random_text(r, 40, 5000), "a")] * 30  # copies are one document
    rows += [(t, None) for t in ODD_TEXTS] + [("a b c d e f\n" * 9 + "#$ é", "b"), ("A b c d e a b c d e", "b")]
    return rows, spark.createDataFrame([(i, t, h, "x") for i, (t, h) in enumerate(rows)],
                                       "doc_id long, text string, source string, line string").repartition(3)


def test_quality_verdicts(spark):
    rows, docs = quality_documents(spark)

    def lines(text):
        return [x for x in (text or "").split("\n") if split(x)]

    def key(line):
        return re.sub("[1-9]", "0", line.strip(" \t\n\v\f\r").lower())
    seen, contents = defaultdict(set), defaultdict(set)
    for text, host in rows:
        contents[host].add(text)
        for line in lines(text):
            seen[host, key(line)].add(text)
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == len(rows)
    for i, (text, host) in enumerate(rows):
        words, row = split(text), found[i]
        common = [x for x in lines(text) if len(seen[host, key(x)]) > max(5, 0.002 * len(contents[host]))]
        removed = sum(len(split(x)) for x in common)
        failed = len(words) < 10 or 100 * repeated(words) > 20 * len(words)
        left = len(words) - removed
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.n_removed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines(text)) - len(set(lines(text))), repeated(words), removed), text
        assert (row.failed, row.kept) == (failed, not failed and left >= max(10, 0.5 * len(words))), text
    assert {r.kept for r in found.values() if not r.failed} == {True, False}
    kept = quality.cleaned(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found.values())
    assert not any("home" in r.text.lower() for r in kept.where("source = 'a'").collect())
    assert quality.judge(docs.limit(0)).count() == 0


def cheapest(rows):
    """Cost and edits of the cheapest repair, by a search over all of them in order of cost, then edits."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        role = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", at, role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + cut, edits + "R", at + 1, role))
                if initial == role or initial == "s" and not last:
                    heapq.heappush(queue, (cost + cut, edits + "K", at + 1, initial))


# Made-up conversations: every mix of roles, faults and missing turns.
TEXTS = ["Yes.", "No.", "Why?", "cut off", " \n", "", "Ünd!", "a long one, in the end."]
ROLES = ["user", "assistant", "user", "assistant", "system", "", "tool"]


def conversations(r, n):
    found = {}
    for conv in range(n):
        found[conv] = [(r.choice([None, *range(9)]) if r.random() < 0.1 else turn, r.choice(ROLES),
                        r.choice([None, *TEXTS]) if r.random() < 0.6 else f"{r.random()}.")
                       for turn in range(r.randint(1, 12))]
    return found


def by_turn(rows):
    return sorted(((t, role, text or "") for t, role, text in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))


def check(rows, got):
    rows, seen, faults = by_turn(rows), set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      None if end in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = cheapest([(role[:1], fault) for (_, role, _), fault in zip(rows, faults, strict=True)])
    assert (got.cost, got.audit) == (cost, audit)
    assert [got.blank, got.duplicate, got.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    numbers = {t for t, _, _ in rows if t is not None}
    assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    initials = [role[:1] for _, role, _ in rows]
    assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    repaired, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit in "RI":
            role = "assistant" if repaired and repaired[-1].startswith("u") else "user"
        if edit != "D":
            repaired.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x in repaired))
    assert got.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


@pytest.mark.parametrize("settle_after", [1, 256])
def test_repairs_are_the_cheapest(spark, monkeypatch, settle_after):
    # The session's workers import the module anew, so the small limit is only seen by the direct calls below.
    monkeypatch.setattr(repair, "_SETTLE_AFTER", settle_after)
    found = conversations(rng(3), 400)
    for rows in found.values():
        edits = list(repair.edits_of(iter(by_turn(rows))))
        faults = [(role[:1], fault) for edit, _, role, _, _, fault in edits if edit != "I"]
        assert "".join(e[0] for e in edits) == cheapest(faults)[1]
    if settle_after > 1:
        turns = spark.createDataFrame([(c, *row, "x") for c, rows in found.items() for row in rows],
                                      "conv_id long, turn long, role string, text string, edit string").repartition(3)
        summary = repair.summarise(repair.repair(turns)).collect()
        assert len(summary) == len(found)
        for row in summary:
            check(found[row.conv_id], row)
        assert repair.summarise(repair.repair(turns.limit(0))).count() == 0


def test_long_conversation_and_equal_hashes(monkeypatch):
    r = random.Random(4)
    rows = [(i, r.choice(ROLES[:5]), r.choice(["Yes.", "", f"{i}."])) for i in range(20_000)]
    edits = list(repair.edits_of(iter(rows)))
    want = cheapest([(role[:1], fault) for edit, _, role, _, _, fault in edits if edit != "I"])
    assert "".join(e[0] for e in edits) == want[1]
    monkeypatch.setattr(repair, "_MODULUS", 2)  # nearly all hashes are equal; results must not change
    rows = rows[:2000]
    assert "".join(e[0] for e in repair.edits_of(iter(rows))) == cheapest(
        [(role[:1], fault) for edit, _, role, _, _, fault in repair.edits_of(iter(rows)) if edit != "I"])[1]
