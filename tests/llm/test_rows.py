"""Operators that judge, shard or group single rows, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from cadence.llm import exact_dedup, quality, sharding, url_filter
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    texts = [*ODD_TEXTS, "a b c a b c d", "a a a a", "x y z", "a b c x a b c", "l # 1\nl # 1\n\n \nl # 1 |", "p q r s p q t p q r"]
    out = quality.judge(documents(spark, texts)).collect()
    assert len(out) == len(texts)
    for r in out:
        want = plain_measures(texts[r.doc.doc_id])
        assert tuple(r[m] for m in quality.MEASURES) == want, texts[r.doc.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert quality.judge(documents(spark, ["a"]).where("false")).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_are_not(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [good] * 200 + ["junk"] * 95 + [good] * 5 + ["junk", good]
    hosts = ["fine"] * 200 + ["bad"] * 100 + [None, "tiny"]
    docs = documents(spark, texts, hosts)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert Counter(r.source for r in kept.collect()) == {"fine": 200, "tiny": 1}


def test_shards(spark):
    docs = odd_documents(spark)
    out = sharding.shard_documents(docs, [1.0] * 5).collect()
    texts = ODD_TEXTS * 2
    slots = defaultdict(list)
    for r in out:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body))
        assert r.grown_shard in (r.shard, 5)
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_shares_follow_weights(spark):
    keys = spark.range(20_000)
    shares = Counter(r.s for r in keys.select(sharding.rendezvous(keys.id, [1, 0, 3]).alias("s")).collect())
    assert shares[1] == 0 and 0.73 < shares[2] / 20_000 < 0.77


def test_exact_copies(spark):
    long = "same start " * 600
    texts = [*ODD_TEXTS, *ODD_TEXTS, long + "a", long + "b", long + "a", "word\x00", "éa", "éa"]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    out = exact_dedup.copy_groups(docs).collect()
    assert len(out) == docs.count()
    for r in out:
        text = r.doc.text or ""
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert not r.kept or r.doc.doc_id == r.keep_id
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.copy_groups(docs.where("false")).count() == 0


RULES = dict(allow=["example.net/en/", "org/fr/", "a.b.net/x"], block=["net/", "example.com/de/", "shop.org"])


def plain_verdict(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = []
    for verdict, rules in RULES.items():
        for rule in rules:
            h, slash, p = rule.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://x.net", "http://x.net/", "https://EXAMPLE.net/en/1?q=://y.com/", "http://m.example.net/english",
            "http://example.net/en", "http://myexample.com/de/", "http://www.example.com/de/a/b#c", "http://a.org/fr/", "http://a.org/fr", "https://shop.org",
            "https://shop.org/fr/1", "http://c.a.b.net/xyz", "http://a.b.net/y/x", "http://a.org?x=/fr/", "http://é.org/fr/ü", "x" * 9000 + "://q.net//en/", "http://q.org\n/fr/\n"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    for most in (10_000, 12):
        out = url_filter.filter_urls(pages, **RULES, max_trie_chars=most).collect()
        assert len(out) == len(pages.collect())
        for r in out:
            assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.page.url), r.page.url
    assert {r.verdict for r in url_filter.filter_urls(pages, [], [], otherwise="block").collect()} == {"block"}


def test_ties_between_rules_do_not_depend_on_the_parts(spark):
    pages = spark.createDataFrame([("http://a.b/ccde",), ("http://x.y/z",)], "url string")
    for allow, block, want in ((["a.b/cc"], ["b/ccde"], {"allow"}), (["b/ccde"], ["a.b/cc"], {"allow", "block"}), (["x.y/", "b/"], ["b/", "x.y/"], {"block"})):
        found = [{r.page.url: r.verdict for r in url_filter.filter_urls(pages, allow, block, max_trie_chars=most).collect()} for most in (10_000, 1)]
        assert found[0] == found[1] and set(found[0].values()) == want
