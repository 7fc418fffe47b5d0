"""Runs: stretches of a text that repeat the same words over and over.

All maximal runs of a text are found from two suffix trees, of its words and of
its words reversed. An Euler tour of a tree answers in constant time how far two
positions read alike, forwards in one tree and backwards in the other. Each run
holds a root, the least rotation of its period in one of the two orders of
words, and the longest such root at every position follows from the order of
the suffixes. These candidates, two for each word, are extended both ways.

Words that are too rare for any run cut a text first, so most texts need no tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cadence.llm.common import whole_row

#: A run repeats its period this often at least, and has this many words.
REPEATS, MIN_WORDS = 4, 6
#: Times that a text is cut at rare words before what is left goes to the trees.
CUTS = 6


def suffix_tree(symbols: list[int], size: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of ``symbols``, which are below ``size`` and end with one that occurs nowhere else.

    Returns the edges, from ``node * size + first symbol`` to the child, and
    where the text of the edge into each node begins and ends. A leaf's edge
    has no end (-1); leaves are numbered in the order of their suffixes.
    """
    edges, begin, end, link = {}, [0], [0], [0]
    node = length = at = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        fresh = 0
        while pending:
            if not length:
                at = i
            edge = node * size + symbols[at]
            child = edges.get(edge)
            if child is None:
                edges[edge] = len(begin)
                begin.append(i)
                end.append(-1)
                link.append(0)
                above = node
            else:
                span = (end[child] if end[child] >= 0 else i + 1) - begin[child]
                if length >= span:
                    node, at, length = child, at + span, length - span
                    continue
                if symbols[begin[child] + length] == symbol:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                above = edges[edge] = len(begin)
                begin += [begin[child], i]
                end += [begin[child] + length, -1]
                link += [0, 0]
                begin[child] += length
                edges[above * size + symbol] = above + 1
                edges[above * size + symbols[begin[child]]] = child
            if fresh:
                link[fresh] = above
            fresh = above
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - pending + 1
    return edges, begin, end


class Extensions:
    """How far any two suffixes of a text read alike, each in constant time."""

    def __init__(self, symbols: list[int], size: int):
        edges, begin, end = suffix_tree(symbols, size)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))[np.argsort(keys)].tolist()
        first = np.concatenate([[0], np.cumsum(np.bincount(keys // size, minlength=len(begin)))]).tolist()
        suffix = (np.cumsum(np.array(end) < 0) - 1).tolist()
        # Of the tour's depths only the least between two neighbouring leaves matters: that of the node where it turned.
        order, turns, turned = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            turned = turn if turn >= 0 else turned
            if end[node] < 0:
                order.append(suffix[node])
                turns.append(turned)
                continue
            depth = above + end[node] - begin[node]
            below = children[first[node]:first[node + 1]]
            stack += [(child, depth, depth) for child in below[:0:-1]]
            stack.append((below[0], depth, -1))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [np.array(turns, np.int32)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at ``a`` and at ``b`` share from their start; ``a`` and ``b`` differ."""
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        high = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << int(k))])
        return out


def _next_above(ranks: list[int]) -> list[int]:
    """For each position the next one with a greater rank, or -1."""
    out, open_ = [-1] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] < rank:
            out[open_.pop()] = i
        open_.append(i)
    return out


def _tree_runs(words: list, repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    numbers: dict = {}
    # Zero ends both texts and comes before all words.
    symbols = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    n, size = len(words), len(numbers) + 1
    forwards, backwards = Extensions([*symbols, 0], size), Extensions([*symbols[::-1], 0], size)
    here = np.arange(n)
    found = []
    for ranks in (forwards.rank, -forwards.rank):
        root_end = np.array(_next_above(ranks.tolist())[:n])
        i = here[root_end >= 0]
        j = root_end[i]
        # A run that is long enough holds the root several times; only its first whole one is extended.
        start, end = i - backwards(n - i, n - j), j + forwards(i, j)
        keep = (end - start >= np.maximum(min_words, repeats * (j - i))) & (i - start < j - i)
        found += zip(start[keep].tolist(), (end - start)[keep].tolist(), (j - i)[keep].tolist())
    return sorted(set(found))


def runs(words: list, repeats: int = REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, sorted.

    A run has at least ``min_words`` words and ``repeats`` times its smallest
    period, and no word beside it continues the period. ``repeats`` is 2 or more.
    """
    open_, found = [(0, len(words), 0)], []
    while open_:
        lo, hi, cuts = open_.pop()
        if hi - lo < min_words:
            continue
        part = words[lo:hi]
        times = Counter(part)
        rare = [i for i, w in enumerate(part, lo) if times[w] < repeats] if cuts < CUTS else []
        if rare:
            open_ += [(a + 1, b, cuts + 1) for a, b in zip([lo - 1, *rare], [*rare, hi]) if b - a > min_words]
        else:
            found += [(lo + start, length, period) for start, length, period in _tree_runs(part, repeats, min_words)]
    return sorted(found)


def collapsed(words: list, found: list[tuple[int, int, int]]) -> list:
    """``words`` with each run cut to its first period."""
    if not found:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def text_runs(docs: DataFrame, text: str = "text", repeats: int = REPEATS, min_words: int = MIN_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Every run of each text, and the text without the repetitions.

    Words are separated by ASCII white space and numbered from 0. Returns
    ``doc`` (a struct of the columns in ``keep``, all by default), ``runs``
    (structs of ``start``, ``length`` and ``period``, sorted) and ``collapsed``,
    the words joined by single spaces with each run cut to its first period.
    Null and empty texts have no runs and collapse to an empty text; repeated
    rows are treated alike; texts of any length are read whole. An empty table
    gives an empty result.
    """
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    rows = docs.select(kept_columns.alias("doc"), docs[f"`{text}`"].alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for value in batch["text"].to_pylist():
                words = (value or "").encode().split()
                found = runs(words, repeats, min_words)
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapsed(words, found)).decode())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(all_runs, pa.list_(run)), pa.array(texts, pa.string())], names=["doc", "runs", "collapsed"])

    one = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    return rows.mapInArrow(find, T.StructType([rows.schema["doc"], T.StructField("runs", T.ArrayType(one)), T.StructField("collapsed", T.StringType())]))
