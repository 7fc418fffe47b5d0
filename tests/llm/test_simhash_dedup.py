"""SimHash groups against a plain fingerprint and a comparison of all pairs."""

import random

import xxhash

from cadence.llm import simhash_dedup
from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_near_dedup import edited


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest position that links of three bits or fewer lead to."""
    group = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    return group


def test_groups(spark):
    rng = random.Random(11)
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(30, 400))] for _ in range(30)]
    texts = [*ODD_TEXTS, "WORD", "a b c", "A  b\nC"] + [edited(rng, b, rng.randint(0, 3)) for b in base for _ in range(6)]
    docs = documents(spark, texts)
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    out = simhash_dedup.simhash_groups(docs.unionByName(docs.where("doc_id in (4, 30)"))).collect()
    assert len(out) == len(texts) + 2
    assert 30 < len(set(groups)) < len(set(prints))
    for r in out:
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc.doc_id], groups[r.doc.doc_id])
    assert sum(r.kept for r in out) == len(set(groups))
    assert simhash_dedup.simhash_groups(docs.where("false")).count() == 0


def test_no_link_is_lost_in_crowded_buckets(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {rng.getrandbits(64) for _ in range(100)} | {0, 2**64 - 1, 7, 2**63}
    for centre in centres:
        # Steps of one to five bits, mostly in one segment, so that buckets stay crowded for several segments.
        for _ in range(150):
            bits = rng.sample(range(14), rng.randint(1, 4)) + rng.sample(range(64), rng.randint(0, 1))
            prints.add(centre ^ sum(1 << b for b in bits))
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    want = plain_groups(prints)
    for crowd in (1024, 4):
        monkeypatch.setattr(simhash_dedup, "CROWD", crowd)
        links = [(a % 2**64, b % 2**64) for a, b in simhash_dedup.close_prints(rows).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        at = {p: i for i, p in enumerate(prints)}
        group = list(range(len(prints)))
        for a, b in links:
            least, most = sorted((group[at[a]], group[at[b]]))
            group = [least if g == most else g for g in group]
        assert group == want
        assert len(links) < 4 * 10 * len(prints)
