"""The manifest against a tree built whole in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm import merkle_manifest
from tests.llm.rows import documents, odd_documents

COLUMNS = ["doc_id", "source", "text"]


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(digests):
    """Root, and for each leaf what stands beside its way up."""
    beside, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j, (_, below) in enumerate(run):
                for leaf in below:
                    beside[leaf].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((joined(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], beside


def plain_manifest(rows):
    """For each (source, doc_id): leaf, subroot, root and digest of the proof; and the way up."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        mine = sorted((r for r in rows if r.source == s), key=lambda r: r.doc_id)
        leaves = [plain_leaf(*[r[c] for c in COLUMNS]) for r in mine]
        trees[s] = (mine, leaves, *plain_tree(leaves))
    root, upper = plain_tree([trees[s][2] for s in sources])
    out = {}
    for s, above in zip(sources, upper):
        mine, leaves, subroot, lower = trees[s]
        for r, leaf, below in zip(mine, leaves, lower):
            out[s, r.doc_id] = (leaf, subroot, root, joined(*[x for pair in below + above for x in pair]), below + above)
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3 ** levels)
    sizes = {"a": 1, "b": 2, "c": 3, "é": 4, "Z": 9, "": 10, None: 11, "big": 100}
    hosts = [s for s, n in sizes.items() for _ in range(n)]
    docs = documents(spark, [None if i % 7 == 0 else f"text\n{i % 5}\n" for i in range(len(hosts))], hosts)
    docs = docs.withColumn("seen", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    want = plain_manifest(docs.collect())
    for wanted in (None, F.col("doc_id") % 10 == 3):
        out = merkle_manifest.verified_documents(docs, COLUMNS, received={"text": "seen"}, wanted=wanted).collect()
        assert sorted(r.doc.doc_id for r in out) == [i for i in range(len(hosts)) if wanted is None or i % 10 == 3]
        for r in out:
            leaf, subroot, root, proof, beside = want[r.doc.source, r.doc.doc_id]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, proof)
            folded = plain_leaf(r.doc.doc_id, r.doc.source, r.doc.seen)
            for before, after in beside:
                folded = joined(before, folded, after)
            assert r.folded_root == folded
            assert r.verified == (r.doc.seen == r.doc.text) == (folded == root)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    out = merkle_manifest.verified_documents(docs, COLUMNS, keep=["doc_id"]).collect()
    assert len(out) == docs.count() and all(r.verified for r in out) and len({r.root for r in out}) == 1
    assert merkle_manifest.verified_documents(docs.where("false"), COLUMNS).count() == 0
    one = merkle_manifest.verified_documents(docs.where("doc_id = 4"), COLUMNS).collect()[0]
    assert one.leaf == one.subroot == one.root == plain_leaf(4, "h", "word") and one.proof_sha256 == joined()


def test_fewest_nodes():
    for width in (1, 2, 3, 5, 27, 30):
        for leaves in ([0], [width - 1], [0, width - 1], list(range(width // 2, width)), list(range(width))):
            found = set(merkle_manifest.missing_nodes(leaves, width))
            # Nothing that the leaves give themselves is fetched, and nothing off their ways up.
            reached = [{at // 3 ** level for at in leaves} for level in range(6)]
            assert all(at not in reached[level] and at // 3 in reached[level + 1] for level, at in found)
            assert (not found) == (len(set(leaves)) == width)
