"""Allowing and blocking URLs by host and path.

All rules form one trie: first the host's labels from the last to the first,
then the path's segments. A URL walks down as far as it fits, and the longest
rule on its way decides, so an exception inside a blocked domain (or a blocked
part of an allowed one) needs no special order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import store
from cadence.sources.tables import read_table

#: Characters of rules sent to every executor at once; longer lists are applied part by part.
MAX_TRIE_CHARS = 32_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie of (verdict, rule) entries such as ``("block", "example.com/de/")``.

    Inner keys are host labels, then whole path segments with their closing
    slash. A rule that ends inside a segment is kept as the text that the
    segment must start with. Of a rule that is both allowed and blocked, the
    block counts.
    """
    root: dict = {}
    for verdict, rule in sorted(rules):
        host, slash, rest = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, tail = (slash + rest).split("/")
        node = node if not slash else node.setdefault("/", {})
        for segment in whole[1:]:
            node = node.setdefault(segment + "/", {})
        # Sorted, a block comes after the same rule as an allow.
        node.setdefault(None, {})[tail] = (rule, verdict)
    return root


def look_up(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest (rule, verdict) that fits, or None."""
    best = None

    def offer(node: dict, rest: str) -> None:
        nonlocal best
        for tail, entry in node.get(None, {}).items():
            if rest.startswith(tail) and (best is None or len(entry[0]) >= len(best[0])):
                best = entry

    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        offer(node, "")
        inner, at = node.get("/") if path.startswith("/") else None, 1
        while inner is not None:
            offer(inner, path[at:])
            end = path.find("/", at) + 1
            inner, at = (inner.get(path[at:end]), end) if end else (None, at)
    return best


def _parts(rules: list[tuple[str, str]], most: int) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for rule in rules:
        if part and size + len(rule[1]) > most:
            yield part
            part, size = [], 0
        part.append(rule)
        size += len(rule[1])
    if part:
        yield part


def _longest(trie: Broadcast):
    @F.pandas_udf("rule string, verdict string")
    def longest(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        hits = [look_up(trie.value, h, p) or (None, None) for h, p in zip(hosts, paths)]
        return pd.DataFrame(hits, columns=["rule", "verdict"])

    return longest


def filter_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], url: str = "url",
                otherwise: str = "allow", max_trie_chars: int = MAX_TRIE_CHARS) -> DataFrame:
    """``pages`` as struct ``page``, with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A rule ``host/path`` fits the host and its subdomains if the URL's path
    starts with the rule's; the longest rule decides, of two equally long ones
    that with more host labels, and a block before the same rule as an allow.
    Lists of over ``max_trie_chars`` characters are applied part by part, so that
    executors hold one part at a time. URLs that no rule fits get ``otherwise`` and a null rule, as do null URLs and those without
    ``://``, whose host and path are empty. Repeated rows are judged alike.
    """
    rules = [("allow", r) for r in allow] + [("block", r) for r in block]
    out = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                       host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    kept = F.lit(None).cast("struct<size: int, labels: int, verdict: string, rule: string>")
    out = out.withColumn("hit", kept)
    parts = list(_parts(rules, max_trie_chars))
    for part in parts:
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(part))
        hit = _longest(trie)("host", "path")
        labels = F.size(F.split(F.substring_index(hit["rule"], "/", 1), r"\."))
        # Of structs the greatest has the longest rule, then the most host labels; "block" is greater than "allow".
        found = F.when(hit["rule"].isNotNull(), F.struct(F.length(hit["rule"]).alias("size"), labels.alias("labels"), hit["verdict"].alias("verdict"), hit["rule"].alias("rule")))
        out = out.withColumn("hit", F.greatest("hit", found))
        if len(parts) > 1:
            out = store(out, "url-verdicts")
            trie.destroy()
    return out.select("page", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page: one top-level domain and one language section blocked, one section of each kept open."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    out = filter_urls(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])
    return out.select("page.page_id", "host", "path", "rule", "verdict")
