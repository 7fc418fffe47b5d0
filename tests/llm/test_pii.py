"""Personal data against plain regular expressions. All addresses, numbers and secrets are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cadence.llm import pii
from tests.llm.rows import ODD_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")) or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)) \
                    or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, m.end()))
    return sorted(out)


def noise(seed):
    rng = random.Random(seed)
    parts = ["a.b@c.de", "@", ".", "x_", "é🙂", " ", "\n", "1", "23", "192.168.0.1", "300.1.2.3", "+1 (509) 555-6973", "4111 1111 1111 1111", "-", "+", "4111111111111111", "(", ") ", "0"]
    return "".join(rng.choice(parts) for _ in range(60))


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(spark)


def test_strict_spans_stay(spark, detector):
    texts = [*ODD_TEXTS, "9" * 6000, "a@" * 3000, "1.2." * 2000, *map(noise, range(150))]
    for r in pii.find_pii(documents(spark, texts), detector).collect():
        want = plain_spans(texts[r.doc.doc_id] or "")
        assert [(x.start, x.kind, x.end) for x in r.strict] == want
        assert {(x.start, x.kind, x.end) for x in r.spans} >= set(want)
        assert all(r.body[x.start:x.end] == x.match for x in r.spans)


def test_trees_on_unseen_examples(spark, detector):
    seen = F.struct(*[c.alias(n) for n, c in pii.features(F.col("proposer"), F.col("match"), F.col("before")).items()])
    rows = pii.examples(spark, 2000, seed=9).select("label", (detector.score(seen) >= detector.threshold).alias("hit")).collect()
    hits = [r.label for r in rows if r.hit]
    assert sum(hits) / len(hits) > 0.95 and sum(hits) / sum(r.label for r in rows) > 0.85


def test_redaction(spark, detector):
    texts = [None, "", "nothing here", "write to jo@ex.org or +1 (509) 555-6973 now", 'the token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f" of', "é🙂 192.168.0.1!"]
    docs = documents(spark, texts)
    out = pii.redact(docs, detector)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert [got[i].text for i in range(6)] == [None, "", "nothing here", "write to <EMAIL> or <PHONE> now", 'the token = "<SECRET>" of', "é🙂 <IP>!"]
    assert got[5].n_chars == 8
    assert pii.redact(docs.where("false"), detector).count() == 0


def test_nothing_is_left_beside_well_formed_parts(spark, detector):
    # All made up; the digits inside the secret pass the card checksum.
    cases = {
        "write to josé.garcía@example.com now": "write to <EMAIL> now", "müller@example.de. Next": "<EMAIL>. Next",
        'token = "ab4111111111111111cdef9c8b45435718dcc700c184a7e303cdc64c6a8f7f00" x': 'token = "<SECRET>" x',
        "mailto:jo@ex.org, a=jo@ex.org https://x.org/?m=jo@ex.org&b=1": "mailto:<EMAIL>, a=<EMAIL> https://x.org/?m=<EMAIL>&b=1",
        "card=4111111111111111 (4111 1111 1111 1111)": "card=<CARD> (<CARD>)", "call (+1 (509) 555-6973).": "call (<PHONE>).", "to jo@ex.org.": "to <EMAIL>.",
        "from 192.168.0.1 10.0.0.1 on": "from <IP> <IP> on"}
    out = pii.redact(documents(spark, list(cases)), detector).orderBy("doc_id").collect()
    assert [r.text for r in out] == list(cases.values())
