"""Repeated passages against a dictionary of all strings."""

import random

from cadence.llm import substring_dedup
from tests.llm.rows import ODD_TEXTS, documents


def plain(texts, width):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(data[i:i + width])
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_stretches_cover_every_string_once_in_blocks(monkeypatch):
    data = "".join(random.Random(3).choice("abc ") for _ in range(5000)).encode()
    for block in (substring_dedup.BLOCK, 700):
        monkeypatch.setattr(substring_dedup, "BLOCK", block)
        _, _, first, count = substring_dedup.stretches(data, 100, 32)
        assert [i for a, n in zip(first, count) for i in range(a, a + n)] == list(range(4901))


def test_repeats(spark):
    rng = random.Random(8)
    line = "".join(rng.choice("abcdefgh ") for _ in range(2000))
    piece = lambda n: line[(a := rng.randrange(2000 - n)):a + n]
    noise = lambda n: "".join(rng.choice("abcdefghé ") for _ in range(n))
    texts = [*ODD_TEXTS, *["".join(rng.choice([noise, piece])(rng.randint(1, 300)) for _ in range(6)) for _ in range(150)], line, line]
    want = plain(texts, 100)
    docs = documents(spark, texts)
    got = sorted(substring_dedup.drop_repeats(docs).collect())
    assert [tuple(r)[1:] for r in got] == want
    twice = substring_dedup.drop_repeats(docs.unionByName(docs.where("doc_id = 30"))).where("doc_id = 30").collect()
    assert sorted(r.n_removed for r in twice) == [want[30][1], want[30][0]]
    assert substring_dedup.drop_repeats(docs.where("false")).count() == 0
