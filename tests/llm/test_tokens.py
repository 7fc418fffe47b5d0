"""Token operators against the tokenizers library on whole texts."""

import functools
import hashlib
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import chunk_codec, packing, token_counts, tokens
from tests.llm.rows import ODD_TEXTS, documents, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
BYTES, WORDS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"


library = functools.cache(Tokenizer.from_file)
codec_of = functools.cache(lambda: chunk_codec.ChunkCodec(Path(WORDS).read_text()))


def library_ids(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


def noise(seed, n=300):
    rng = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "\t", "é", "Ñandú", "ing", "'s", "'", "12", ".", ",,", "́", " ", "中", "<|endoftext|>", "X", "ß", "-", "\x1d", "İ", "Σ"]
    return "".join(rng.choice(parts) for _ in range(n))


@pytest.mark.parametrize("text", [*ODD_TEXTS, *map(noise, range(25))])
def test_ids_equal_the_librarys(text):
    text = text or ""
    assert tokens.text_encoder(Path(BYTES).read_text()).ids(text) == tokens.packed(library_ids(BYTES, text))
    codec = codec_of()
    ids = codec.encode(text)
    assert ids == tokens.packed(library_ids(WORDS, text))
    assert codec.decode(ids) == library(WORDS).decode(library_ids(WORDS, text), skip_special_tokens=False)


def test_equal_passages_fall_into_equal_chunks():
    passage = " ".join(f"word{i}" for i in range(3000)).encode()
    a, b = b"one start " + passage, b"quite another beginning " + passage
    chunks = lambda d: {d[x:y] for x, y in zip([0, *chunk_codec.cut_points(d)], chunk_codec.cut_points(d))}
    shared = sum(map(len, chunks(a) & chunks(b)))
    assert shared > 0.8 * len(passage)


def test_memo_lets_old_words_go(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    memo = tokens.Memo(len)
    assert [memo["x" * (i % 7)] for i in range(50)] == [i % 7 for i in range(50)]
    assert len(memo) <= 3


def test_counts(spark):
    docs = odd_documents(spark)
    got = token_counts.count_tokens(docs, BYTES).collect()
    want = sorted((i, len((t or "").encode()), len(library_ids(BYTES, t))) for i, t in [(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, got)) == want
    assert token_counts.count_tokens(docs.where("false"), BYTES).count() == 0


def test_round_trip_digests(spark):
    docs = odd_documents(spark)
    for r in chunk_codec.encode_documents(docs, WORDS, digests=True).collect():
        ids = library_ids(WORDS, (ODD_TEXTS * 2)[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded == hashlib.sha256(library(WORDS).decode(ids, skip_special_tokens=False).encode()).hexdigest()


def check_packing(rows, texts, capacity):
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    for i, t in enumerate(texts):
        ids = [*library_ids(BYTES, t), 2]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.length for r in own[1:]] == [capacity] * (len(own) - 1)
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids) for r in own)
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own]])[:-1])
    return len(bins)


def test_packing(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *[" ".join(["the"] * rng.randint(1, 90)) for _ in range(300)]]
    rows = packing.pack_documents(documents(spark, texts), BYTES, capacity=64, with_ids=True).collect()
    n = check_packing(rows, texts, 64)
    least = -(-sum(r.length for r in rows) // 64)
    assert n <= least * 1.02 + 1
    assert packing.pack_documents(documents(spark, ["a"]).where("false"), BYTES).count() == 0


def test_solutions_hold_every_piece():
    rng = random.Random(2)
    demand = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
    count = lambda s: {k: sum(p.get(k, 0) * n for p, n in s) for k in demand}
    a, b = packing.best_fit(demand, 100), packing.best_fit(demand, 100, rng)
    for solution in (a, b, packing.crossover(a, b, demand, 100, rng)):
        assert count(solution) == demand
        assert all(sum(k * n for k, n in p.items()) <= 100 for p, _ in solution)
