"""Stretches of a text that repeat with a period, found through suffix trees.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that can't grow on either side without breaking the period.  Every run
holds a Lyndon word of length ``q`` that is the longest one at its start, under
the usual order of words or the reversed one.  So each place gives two
candidates: its longest Lyndon word and the place right behind it.  How far the
two places agree forwards comes from the suffix tree of the words, backwards
from that of the reversed words, both by the depth of the lowest common
ancestor of two leaves, which an Euler tour answers in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosift.llm.columns import row_slices
from promosift.session import ship_package

LEAST_WORDS = 6  # of a run that is reported
LEAST_REPEATS = 4  # and how often its period fits in it
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Ukkonen's suffix tree of a list of positive numbers, and the longest common
    prefix of any two suffixes."""

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]  # the end differs from all others, so every suffix has a leaf
        self._build()
        self.order, turns = self._tour(descending=False)
        self.rank = np.empty(len(self.order), np.int64)
        self.rank[self.order] = np.arange(len(self.order))
        # Row k holds the shallowest turn of the tour among 2**k neighbours.
        self.shallowest = [np.array(turns, np.int32)]
        while 2 << len(self.shallowest) - 1 <= len(turns):
            half = 1 << len(self.shallowest) - 1
            row = self.shallowest[-1]
            self.shallowest.append(np.minimum(row[:-half], row[half:]))

    def _build(self) -> None:
        s, n = self.symbols, len(self.symbols)
        begin, end, link, below = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for i, c in enumerate(s):
            waiting += 1
            fresh = 0  # an inner node made in this step that has no suffix link yet
            while waiting:
                if not length:
                    edge = i
                child = below[node].get(s[edge])
                if child is None:
                    below[node][s[edge]] = len(begin)
                    begin.append(i), end.append(n), link.append(0), below.append(None)
                    if fresh:
                        link[fresh] = node
                        fresh = 0
                else:
                    first = begin[child]
                    size = end[child] - first
                    if length >= size:
                        edge, length, node = edge + size, length - size, child
                        continue
                    if s[first + length] == c:
                        if fresh:
                            link[fresh] = node
                        length += 1
                        break
                    inner = len(begin)
                    below[node][s[edge]] = inner
                    begin += first, i
                    end += first + length, n
                    link += 0, 0
                    begin[child] = first + length
                    below += {c: inner + 1, s[first + length]: child}, None
                    if fresh:
                        link[fresh] = inner
                    fresh = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.begin, self.end, self.below = begin, end, below

    def _tour(self, descending: bool) -> tuple[list[int], list[int]]:
        """Suffixes in the order of their leaves, and the depth of the node where
        the tour turned from the leaf before.  A suffix that begins others comes first."""
        begin, end, below, n = self.begin, self.end, self.below, len(self.symbols)
        order, turns, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            depth += end[node] - begin[node]
            children = below[node]
            if children is None:
                order.append(n - depth)
                turns.append(turn)
                continue
            symbols = sorted(children, reverse=not descending)  # the last one on the stack comes first
            if descending and symbols[0] == 0:
                symbols = [*symbols[1:], 0]
            last = symbols.pop()
            stack += [(children[c], depth, depth) for c in symbols]
            stack.append((children[last], depth, turn))
        return order, turns

    def ranks(self, descending: bool) -> list[int]:
        """Each suffix's place in the order of suffixes, with symbols ascending or descending."""
        if not descending:
            return self.rank.tolist()
        rank = np.empty(len(self.order), np.int64)
        rank[self._tour(descending=True)[0]] = np.arange(len(self.order))
        return rank.tolist()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and at ``b``, which differ."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.shallowest[k]
            out[at] = np.minimum(row[low[at] + 1], row[high[at] + 1 - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank: where its longest Lyndon word ends."""
    out, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, np.int64)


def runs_of(codes: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs among numbered words, by start, then period.

    A run has ``least_words`` words at least, and ``least_repeats`` (2 or more) times its period.
    """
    n = len(codes)
    if n < least_words:
        return np.zeros((0, 3), np.int64)
    words = (codes - codes.min() + 1).tolist()
    forward, backward = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    for descending in (False, True):
        a = np.arange(n)
        b = _next_smaller(forward.ranks(descending))[:n]  # the end, at n, ranks first
        after = forward.common(a, b)
        # Place i is place n - 1 - i of the reversed words; the one before it is n - i there.
        before = backward.common(n - a, n - b)
        found.append(np.stack([a - before, b - a + before + after, b - a], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= least_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def candidate_stretches(codes: np.ndarray, least_words: int = LEAST_WORDS,
                        least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int]]:
    """Ranges of words outside which no run lies.

    Each word of a run occurs in it ``least_repeats`` times at least.  So words
    that are rarer in their range belong to no run, and cut the range in two.
    Nearly all ordinary prose goes that way, and no tree is built for it.
    """
    places = np.arange(len(codes))
    part = np.zeros(len(codes), np.int64)
    for _ in range(12):  # more would only make the ranges smaller
        if not len(places):
            break
        _, of, count = np.unique(part * (int(codes.max()) + 1) + codes[places], return_inverse=True, return_counts=True)
        stays = count[of] >= least_repeats
        settled = stays.all()
        places, part = places[stays], part[stays]
        part = np.cumsum(np.diff(places, prepend=-2) != 1) - 1
        large = np.bincount(part)[part] >= least_words if len(part) else np.zeros(0, bool)
        places, part = places[large], part[large]
        if settled and large.all():
            break
    cuts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return [(int(places[a]), int(places[b - 1]) + 1) for a, b in zip(cuts, [*cuts[1:], len(places)])]


def periodic_runs(text: str | None) -> tuple[np.ndarray, str]:
    """The runs of a text's words, and its words without the repeats, joined by spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [runs_of(codes[a:b]) + [a, 0, 0] for a, b in candidate_stretches(codes)]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    if len(runs):
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def _arrow_runs(runs: list[np.ndarray]) -> pa.Array:
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    ends = np.cumsum([0, *map(len, runs)])
    parts = [pa.array(rows[:, k]) for k in range(3)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(_RUNS_ARROW.value_type)))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are what ASCII white space separates, compared byte by byte.
    ``runs`` lists start, length and period of every run of at least
    ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods, by start, then period.
    ``collapsed`` is the text without words that lie in a run behind its first
    period.  Null, empty and blank texts have no words and an empty result;
    repeated rows give repeated results, an empty table an empty one.  A long
    text takes memory in proportion to its longest periodic stretch.  Columns
    besides doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in row_slices(texts):
                runs, collapsed = zip(*map(periodic_runs, texts[a:b].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], _arrow_runs(runs), pa.array(collapsed, pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of plain columns for each row of :func:`find_periodic_runs`: the number
    of runs, the longest one (ties: the smallest start, then period), and SHA-256
    digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
