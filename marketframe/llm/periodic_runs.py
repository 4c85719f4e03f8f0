"""Finds stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period (words so far apart are equal) that
no neighbouring word continues. Every run holds a copy of its period that is a Lyndon word, smaller
than all its own endings, and reaches from some word to the next smaller suffix in one of two word
orders. So each word starts at most two candidates. A candidate is extended to both sides by the
longest common extensions of its two ends, read from the suffix trees of the text and of its
reversal: the string depth of the lowest common ancestor of two leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketframe.llm.arrow_text import slices, utf8_values, words_of
from marketframe.llm.range_maximum import RangeMaximum

#: Words of the shortest window that has an equal one, one period away, everywhere in a run of three periods.
WINDOW = 8
#: Runs of fewer words are too short to matter.
LEAST_WORDS = 24
#: Periods that a run has at least.
LEAST_PERIODS = 3

FOUND = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType()),
])
ARROW_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class SuffixTree:
    """The suffixes of ``symbols`` (integers from 1 on), built from left to right in linear time.

    ``order`` lists the suffixes from the smallest to the greatest; one that ends inside another is smaller.
    """

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        starts, ends, child = self._grow(text)
        self._tour(max(text) + 1, np.array(starts), np.array(ends), child)

    def _grow(self, text: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
        """Edges by lower node (``starts`` and ``ends`` in the text) and by upper node and first symbol (``child``)."""
        size, last = max(text) + 1, len(text)
        starts, ends, link, child = [0], [0], [0], {}
        self.leaves = leaves = []
        node = edge = length = 0
        for at, symbol in enumerate(text):
            fork = 0  # an inner node that still lacks its link
            while len(leaves) <= at:
                if not length:
                    edge = at
                key = node * size + text[edge]
                below = child.get(key)
                if below is None:
                    top = node
                else:
                    start = starts[below]
                    span = ends[below] - start
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if fork:
                            link[fork] = node
                        break
                    top = child[key] = len(starts)
                    starts.append(start)
                    ends.append(start + length)
                    link.append(0)
                    starts[below] = start + length
                    child[top * size + text[start + length]] = below
                    key = top * size + symbol
                child[key] = len(starts)
                leaves.append(len(starts))
                starts.append(at)
                ends.append(last)
                link.append(0)
                if fork:
                    link[fork] = top
                fork = top if top != node else 0
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = len(leaves)
        return starts, ends, child

    def _tour(self, size: int, starts: np.ndarray, ends: np.ndarray, child: dict[int, int]) -> None:
        """Walks around the tree and notes the string depth at each step."""
        keys = np.fromiter(child.keys(), np.int64, len(child))
        # Greatest child first, as the walk takes the last one put on its stack.
        by_key = np.argsort(-keys)
        children = np.fromiter(child.values(), np.int64, len(child))[by_key].tolist()
        parents, nodes = -(keys[by_key] // size), -np.arange(len(starts))
        first, until = np.searchsorted(parents, nodes, "left").tolist(), np.searchsorted(parents, nodes, "right").tolist()
        spans = (ends - starts).tolist()
        depth, tour, seen = [0] * len(starts), [], [0] * len(starts)
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            here = depth[node]
            seen[node] = len(tour)
            tour.append(here)
            for lower in children[first[node]:until[node]]:
                depth[lower] = here + spans[lower]
                stack += (~node, lower)
        self.places = np.array(seen)[self.leaves]
        self.order = np.argsort(self.places)
        self.depths = RangeMaximum(-np.array(tour, np.int32))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` have in common at their start; ``a`` isn't ``b``."""
        a, b = self.places[a], self.places[b]
        return -self.depths.values[self.depths.places(np.minimum(a, b), np.maximum(a, b) + 1)]


def next_smaller(ranks: list[int]) -> list[int]:
    """For every place the next one with a smaller rank, else the end."""
    end = len(ranks)
    found, waiting = [end] * end, []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def runs_of(symbols: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``symbols`` with so many words and periods (two at least), in order."""
    n = len(symbols)
    tree = SuffixTree(symbols)
    ranks = np.empty(n + 1, np.int64)
    ranks[tree.order] = np.arange(n + 1)
    # In the second order every symbol that is greater here is smaller, the end included.
    ends = np.array([next_smaller(ranks.tolist())[:n], next_smaller((-ranks).tolist())[:n]])
    starts = np.broadcast_to(np.arange(n), ends.shape)
    starts, ends = starts[ends <= n], ends[ends <= n]
    right = tree.common(starts, ends)
    del tree
    left = SuffixTree(symbols[::-1]).common(n - starts, n - ends)
    starts, ends, periods = starts - left, ends + right, ends - starts
    lengths = ends - starts
    long = lengths >= np.maximum(least_words, least_periods * periods)
    return sorted(set(zip(starts[long].tolist(), lengths[long].tolist(), periods[long].tolist())))


def repetitive_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie, from the hashes of a text's words.

    In a run every window of WINDOW words has an equal one at most a third of the run away. A window without an equal
    one that near ends a stretch; shorter stretches then ask for nearer ones, until nothing changes.
    """
    if len(hashes) < LEAST_WORDS:
        return []
    windows, step = hashes.view(np.uint64), 1
    while step < WINDOW:
        windows = windows[:-step] * np.uint64(0x9E3779B97F4A7C15) + (windows[step:] ^ (windows[step:] >> np.uint64(29)))
        step *= 2
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    by_window = np.argsort(windows, kind="stable")
    apart = np.where(windows[by_window[1:]] == windows[by_window[:-1]], np.diff(by_window), len(hashes))
    nearest = np.full(len(windows), len(hashes))
    nearest[by_window[1:]] = apart
    nearest[by_window[:-1]] = np.minimum(nearest[by_window[:-1]], apart)
    found, open_ones = [], [(0, len(hashes))]
    while open_ones:
        start, end = open_ones.pop()
        near = LEAST_PERIODS * nearest[start : end - WINDOW + 1] <= end - start
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False)).reshape(-1, 2) + start
        for low, high in edges.tolist():
            high += WINDOW - 1
            if (low, high) == (start, end):
                found.append((start, end))
            elif high - low >= LEAST_WORDS:
                open_ones.append((low, high))
    return sorted(found)


def runs_in_words(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words, by start, then period."""
    found = set()
    for low, high in repetitive_stretches(np.fromiter(map(hash, words), np.int64, len(words))):
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words[low:high]]
        found.update((low + start, length, period) for start, length, period in runs_of(symbols))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays, unless another run drops it."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[at] for at in np.flatnonzero(kept).tolist()]


def find_runs(docs: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with a struct ``into``: ``runs``, the runs of at least LEAST_WORDS words and LEAST_PERIODS periods
    (``start`` as a word number from 0, ``length``, ``period``), and ``collapsed``, the words that stay when each run
    keeps one period, joined by single spaces.

    Words are runs of anything but ASCII white space. A null text, like one without words, has no runs and an empty
    ``collapsed``. Every row is worked on by itself; a column called ``into`` is replaced.
    """
    others = [name for name in docs.columns if name != into]
    at = others.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            all_runs, texts = [], []
            for value in utf8_values(batch, at):
                words = words_of(value)
                runs = runs_in_words(words)
                all_runs.append([dict(zip(("start", "length", "period"), found)) for found in runs])
                texts.append(b" ".join(collapse(words, runs)).decode())
            columns = [pa.array(all_runs, pa.list_(ARROW_RUN)), pa.array(texts, pa.string())]
            struct = pa.StructArray.from_arrays(columns, names=["runs", "collapsed"])
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*others, into])

    rows = docs.select(*others)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, FOUND)]))
