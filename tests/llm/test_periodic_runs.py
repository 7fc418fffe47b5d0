"""Runs against a search of every start and period."""

import random

import numpy as np
import pytest

from cadence.llm import periodic_runs
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


def plain_runs(words, repeats=4, min_words=6):
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, repeats * period):
                # The smallest period of a stretch is met first.
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, found):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in found)]


@pytest.mark.parametrize("repeats, min_words", [(4, 6), (2, 2), (3, 1)])
def test_runs(repeats, min_words):
    rng = random.Random(repeats)
    for _ in range(1500):
        alphabet = "abcdefgh"[:rng.randint(1, 8)]
        words = []
        while len(words) < rng.randint(0, 60):
            root = [rng.choice(alphabet) for _ in range(rng.randint(1, 6))]
            words += (root * 9)[:rng.randint(1, 9 * len(root))]
        found = periodic_runs.runs(words, repeats, min_words)
        assert found == plain_runs(words, repeats, min_words), words
        assert periodic_runs.collapsed(words, found) == plain_collapse(words, found)


def test_extensions():
    rng = random.Random(3)
    for _ in range(50):
        text = [rng.randint(1, 3) for _ in range(rng.randint(1, 40))] + [0]
        shared = periodic_runs.Extensions(text, 4)
        a, b = np.array([(i, j) for i in range(len(text)) for j in range(len(text)) if i != j]).T
        want = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
        assert shared(a, b).tolist() == want
        assert np.argsort(shared.rank).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_texts(spark):
    texts = [*ODD_TEXTS, "x y " * 20 + "z", "a\na  a a\ta a", "go " * 50_000, "say it again " * 3]
    docs = documents(spark, texts)
    out = periodic_runs.text_runs(docs).collect()
    assert len(out) == len(texts)
    for r in out:
        words = (texts[r.doc.doc_id] or "").encode().split()
        found = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == found
        assert r.collapsed.encode() == b" ".join(plain_collapse(words, found))
    assert periodic_runs.text_runs(odd_documents(spark)).count() == 2 * len(ODD_TEXTS) + 1
    assert periodic_runs.text_runs(docs.where("false")).count() == 0
