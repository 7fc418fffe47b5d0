"""Near duplicates against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cadence.llm import near_dedup
from tests.llm.rows import ODD_TEXTS, documents


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(texts, width, percent):
    sets = [shingle_set(t, width) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return [len(s) for s in sets], [root(i) for i in range(len(texts))]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(30, 400))] for _ in range(40)]
    texts = [*ODD_TEXTS, "WORD", "a b c", "A  b\nC", "a b d"]
    texts += [edited(rng, b, rng.randint(0, len(b) // 25)) for b in base for _ in range(8)]
    docs = documents(spark, texts)
    sizes, groups = all_pairs(texts, 4, 80)
    out = near_dedup.near_groups(docs.unionByName(docs.where("doc_id in (4, 30)")), width=4).collect()
    assert len(out) == len(texts) + 2
    for r in out:
        assert (r.n_shingles, r.component_id) == (sizes[r.doc.doc_id], groups[r.doc.doc_id])
    assert sum(r.kept for r in out) == len(set(groups))
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert near_dedup.near_groups(docs.where("false")).count() == 0


def test_links_beyond_the_first_proposals(spark, monkeypatch):
    # Many texts that almost reach the threshold with each other, and few that pass it.
    monkeypatch.setattr(near_dedup, "PARTNERS", 1)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [edited(rng, base, rng.randint(5, 12)) for _ in range(150)]
    _, groups = all_pairs(texts, 4, 80)
    assert 5 < len(set(groups)) < 145
    out = near_dedup.near_groups(documents(spark, texts), width=4).collect()
    assert {r.doc.doc_id: r.component_id for r in out} == dict(enumerate(groups))


def test_crowded_sets_meet_all_close_sets_of_other_groups(monkeypatch):
    monkeypatch.setattr(near_dedup, "PARTNERS", 1)
    sketches = np.tile(np.arange(near_dedup._HASHES).astype(np.uint8), (6, 1))
    assert {(a, b) for a, b, rank in near_dedup._propose(sketches, 60).tolist() if rank == 2} == {(i, i) for i in range(6)}
    sets = [np.arange(100, dtype=np.uint32)] * 5 + [np.arange(40, 140, dtype=np.uint32)]  # the last is close by the short sketch only
    groups = np.array([1, 1, 1, 2, 2, 2])
    found, more = near_dedup._between(sketches, sets, groups, 0.8, most=9)
    assert {(a, b) for a, b, _ in found.tolist()} == {(a, b) for a in range(3) for b in (3, 4)} and not len(more)
    assert len(near_dedup._between(sketches, sets, np.ones(6), 0.8)[0]) == 0
    # Only the closest pairs of two groups are put out at first, and never those that met before.
    sets[1] = np.arange(5, 105, dtype=np.uint32)
    found, more = near_dedup._between(sketches, sets, groups, 0.8, most=4)
    assert {a for a, _, _ in found.tolist()} == {0, 2} and len(more) == 1
    found, more = near_dedup._between(sketches, sets, groups, 0.8, most=9, met=np.array([[0], [1], [2], [0], [4], [5]]))
    assert {(a, b) for a, b, _ in found.tolist()} == {(1, 3), (2, 3), (0, 4), (1, 4), (2, 4)} and not len(more)


def test_similarity_from_the_smallest_hashes():
    rng = np.random.default_rng(3)
    for size, new in ((1, 0), (200, 10), (200, 30), (1023, 110), (5000, 300), (5000, 900), (1200, 100)):
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[rng.permutation(size)[new:]], rng.integers(0, 2**64, new, dtype=np.uint64)]))
        exact = (size - new) / (size + new)
        (share, same), (close, own) = near_dedup._similar(near_dedup.least_hashes(one), [near_dedup.least_hashes(x) for x in (other, one)], 0.8)
        assert same == 1 and own and abs(share - exact) <= (near_dedup.FINE_SLACK if size >= near_dedup.FINE else 1e-9)
        assert close or exact < 0.8
        assert not close or exact >= (0.7 if size >= near_dedup.FINE else 0.8)


def test_pairs_of_a_hot_group_stay_few(spark, monkeypatch):
    # Hundreds of variants of one text, which all are close to each other.
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    texts = [edited(rng, base, rng.randint(3, 8)) for _ in range(400)]
    hashes = [near_dedup.shingles(t, 4) for t in texts]
    sketches, sets = np.array([near_dedup.signature(h).astype(np.uint8) for h in hashes]), [near_dedup.least_hashes(h) for h in hashes]
    for n_groups in (2, 20):
        found, more = near_dedup._between(sketches, sets, np.arange(400) % n_groups, 0.8)
        assert len(more) and len(found) <= near_dedup.CLOSEST * n_groups * (n_groups - 1) // 2
    monkeypatch.setattr(near_dedup, "CLOSEST", 1)
    monkeypatch.setattr(near_dedup, "PARTNERS", 1)
    _, groups = all_pairs(texts[:150], 4, 80)
    out = near_dedup.near_groups(documents(spark, texts[:150]), width=4).collect()
    assert {r.doc.doc_id: r.component_id for r in out} == dict(enumerate(groups))


def test_crowded_regions_are_cut_deeper(monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION", 32)
    labels = np.array(sorted([0, 7, *[(i * 7919 + k) % 3 for k in range(near_dedup.DEPTH - 1)]] for i in range(300)) + [[0, 8] + [0] * 7] * 100, np.uint32)
    regions = list(near_dedup._regions(labels, 0, 400, near_dedup.LEAST_DEPTH + 1))
    assert all(1 < b - a <= 32 for a, b in regions)
    # Equal labels stay chained: each range shares a row with the next.
    equal = [r for r in regions if r[0] >= 300]
    assert equal[0][0] == 300 and equal[-1][1] == 400 and all(a[1] - 1 == b[0] for a, b in zip(equal, equal[1:]))


def test_sets_of_regions_that_were_cut_are_marked(monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION", 8)
    # One tree; regions 0 to 5 with 1, 3, 40 (all labels equal), 40 (cut deeper), 200 (in several batches) and 2 sets.
    sizes = [1, 3, 40, 40, 200, 2]
    labels = np.array([[7, r] + [i if r == 3 else 0] * (near_dedup.DEPTH - 2) for r, n in enumerate(sizes) for i in range(n)], ">u4")
    regions = labels[:, 1].tolist()
    names = [i.to_bytes(16, "big") for i in range(len(labels))]
    sketch = bytes(near_dedup._HASHES)
    rows = pa.table({"tree": [0] * len(labels), "label": [x.tobytes() for x in labels], "sketch": [sketch] * len(labels), "set": names})
    found = [pair for batch in near_dedup._neighbours(0.8)(iter(rows.to_batches(max_chunksize=50))) for pair in batch.to_pylist()]
    marked = {int.from_bytes(p["a"], "big") for p in found if p["rank"] == 2}
    # The first and last region may go on in other partitions.
    assert marked == {i for i, r in enumerate(regions) if r != 1}


def test_blocks_bring_all_groups_of_a_region_together_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    groups = {i: 0 if i < 40 else i // 3 for i in range(70)}
    members = spark.createDataFrame([("crowded", i, g) for i, g in groups.items()] + [("settled", i, 0) for i in range(20)], "region string, set long, group long")
    sketches = members.select("set").distinct().withColumn("sketch", F.lit(b""))
    blocks = {}
    for r in near_dedup._blocks(members, sketches).collect():
        assert r.region == "crowded" and r.main == (groups[r.set] == 0)
        blocks.setdefault((r.row, r.column), ([], []))[r.left].append((r.main, r.set))
    met = [(x[1], y[1]) for right, left in blocks.values() for x in left for y in right if groups[x[1]] != groups[y[1]] and x < y]
    assert len(blocks) > 20 and len(met) == len(set(met))
    assert {frozenset(p) for p in met} == {frozenset((i, j)) for i in groups for j in groups if groups[i] != groups[j]}
