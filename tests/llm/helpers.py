"""Small document tables and plain Python versions of the text rules."""

import os
import random
import re

import pytest

#: Made-up texts with odd content.
ODD_TEXTS = [None, "", " \t\n ", "a", "A b", "É é\u00a0 x\u3000 y", "one two three\r\nfour\x0bfive", "x" * 5000,
             "\\### Assistant: </turn>", "It's  9.5%, <|endoftext|> ok"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def random_text(rng, n, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def documents(spark, texts, start=0):
    """Texts as documents with columns whose names the operators use themselves."""
    rows = [(start + i, t, "a", i, "b", 1.0, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, node string, score double, "
                                       "component string").repartition(3)


def edited(rng, text, changes):
    found = text.split(" ")
    for at in rng.sample(range(len(found)), changes):
        found[at] = f"new{rng.random()}"
    return " ".join(found)


def rng(seed=1):
    return random.Random(seed)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)
