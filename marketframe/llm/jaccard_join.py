"""Groups of documents whose sets of word n-grams are alike, by an exact join in a metric space.

For sets of known sizes, a Jaccard likeness is a bound on the number of n-grams
in which they differ. That number is a metric, and so is its lower bound, the
Hamming distance between the sets' parity sketches. The join works in this space:

1. *Cells.* Unrelated texts are all about equally far from each other, where pivots
   can't part them, so the space is first cut into cells. Two linked sets differ in at
   most D n-grams; cut by hash into more than D segments, they agree on some of them.
   Each set enters the cells of its D + 1 richest segments, of which a set linked to it
   shares at least one. The members of a cell are a region.
2. *Pivots.* A large region gets pivots, and each member joins the Voronoi region of
   its nearest one.
3. *Windows.* By the triangle inequality, a member can only be linked to one of another
   pivot's region if it is at most 2 D farther from that pivot than from its own. It is
   copied into these regions.
4. *Joins.* Within a region, a walk from its pivot links every member it can reach,
   without naming all pairs of a dense group. The sets named are compared word for
   word. A second round does the same for what is still apart, and names every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrow_text import slices, utf8_values, words_of
from marketframe.llm.components import components, sized
from marketframe.llm.stored import stored

PARITY_BITS = 1024
#: A region with more sets is divided among pivots.
REGION_SETS = 2000
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on all input bits (the finish of SplitMix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit keys of the distinct n-grams of ``size`` lower-cased words; of all words if they are fewer."""
    words = words_of(text.lower())
    if not words:
        return np.zeros(0, U)
    size = min(size, len(words))
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words))
    grams = np.full(len(words) - size + 1, size, U)
    for at in range(size):
        grams = mix(grams + keys[at : len(keys) - size + 1 + at])
    return np.unique(grams)


class Cells:
    """Which cells a set of n-grams enters when pairs of likeness ``least`` must share one.

    Levels double the work of few sets instead of loosening the bound for all: a pair meets at the level of its larger
    set, and a set enters its own level and that of larger ones it may be linked to.
    """

    def __init__(self, least: float):
        self.least, self.apart = least, (1 - least) / (1 + least)
        self.starts = [1]

    def difference(self, sizes: int) -> int:
        """The most n-grams by which two linked sets of together ``sizes`` differ."""
        return floor(self.apart * sizes + 1e-9)

    def levels(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Number, first size and end of each level that a set of ``size`` enters."""
        largest = floor(size / self.least + 1e-9)
        while self.starts[-1] <= largest:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 3 // 2))
        at = int(np.searchsorted(self.starts, size, side="right")) - 1
        while self.starts[at] <= largest:
            yield at, self.starts[at], self.starts[at + 1]
            at += 1

    def of(self, grams: np.ndarray) -> np.ndarray:
        """48-bit keys. Richer segments come first, in the same order for all sets, so that cells say much."""
        sums = np.concatenate([np.zeros(1, U), np.cumsum(mix(grams + U(1)))])
        found = []
        for level, _, end in self.levels(len(grams)):
            differ = self.difference(len(grams) + min(end - 1, floor(len(grams) / self.least + 1e-9)))
            if not differ:
                continue  # only equal sets are linked here
            segments = (self.difference(2 * (end - 1)) + 1) * 6 // 5 + 1
            bounds = np.searchsorted((grams >> U(32)) * U(segments) >> U(32), np.arange(segments + 1))
            keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + U(level << 32) + np.arange(segments).astype(U)) >> U(16)
            found.append(keys[np.lexsort((keys, bounds[:-1] - bounds[1:]))[: differ + 1]])
        return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def parities(grams: np.ndarray) -> bytes:
    """For each of PARITY_BITS parts of the hash range, whether it holds an odd number of n-grams."""
    return np.packbits(np.bincount((grams % U(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def sketches(docs: DataFrame, size: int, least: float) -> DataFrame:
    """``doc``, ``key``, ``member`` (the row's number), ``n``, ``same`` (equal for equal sets), ``parity`` and ``cells`` of
    every document.

    Of equal sets that one task meets, only the first has cells.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, met, number = Cells(least), set(), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            rows = []
            for text in utf8_values(batch, 2):
                grams = shingles(text, size)
                same = int((mix(grams).sum(dtype=U) ^ U(len(grams))).astype(np.int64))
                new = same not in met
                met.add(same)
                rows.append((number, len(grams), same, parities(grams) if new else None, cells.of(grams) if new else None))
                number += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    names = ["doc", "key", "member", "n", "same", "parity", "cells"]
    return docs.select("doc", "key", "text").mapInArrow(run, "doc long, key long, member long, n long, same long, parity binary, cells array<long>")


def first_regions(sketched: DataFrame) -> DataFrame:
    """``region`` and ``member`` of cells with several members; cells with the same members are one region.

    The rows are dealt by cell once, for the count and for the join with it.
    """
    rows = sketched.select("member", F.explode("cells").alias("cell")).where("cell is not null").repartition("cell")
    shared = rows.groupBy("cell").agg(
        F.min("member").alias("first"), F.max("member").alias("last"), F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64("member")).alias("all"),
    ).where("first != last").select("cell", F.xxhash64("first", "last", "rows", "all").alias("region"))
    return rows.join(shared, "cell").select("region", "member").distinct()


class Region:
    """Members of one region, the pivot's own ones (``home``) and those copied into it."""

    def __init__(self, rows: pa.Table, least: float):
        self.least, self.apart = least, (1 - least) / (1 + least)
        self.member, self.n, self.group, self.home = (
            rows.column(name).to_numpy(zero_copy_only=False) for name in ("member", "n", "component", "home")
        )
        self.parity = parity_matrix(rows.column("parity"))

    def near(self, at: int, others: np.ndarray) -> np.ndarray:
        """Those ``others`` whose sizes and parities allow a link to the member ``at``; one of the two is at home."""
        others = others[self.home[others] | self.home[at]]
        n, own = self.n[others], self.n[at]
        others = others[np.minimum(n, own) >= self.least * np.maximum(n, own) - 1e-6]
        differ = np.bitwise_count(self.parity[others] ^ self.parity[at]).sum(axis=1)
        return others[differ <= self.apart * (self.n[others] + own) + 1e-6]

    def walk(self) -> Iterator[tuple[int, int]]:
        """Pairs that connect all members connected by near ones."""
        left = np.arange(len(self.member))
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                found = self.near(at, left)
                yield from ((self.member[at], self.member[x]) for x in found)
                queue.extend(found)
                left = np.setdiff1d(left, found, assume_unique=True)

    def apart_pairs(self) -> Iterator[tuple[int, int]]:
        """All near pairs from different components."""
        for at in range(len(self.member) - 1):
            others = np.arange(at + 1, len(self.member))
            others = others[self.group[others] != self.group[at]]
            yield from ((self.member[at], self.member[x]) for x in self.near(at, others))


def parity_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def voronoi(members: DataFrame, least: float) -> DataFrame:
    """``members`` with ``pivot`` and ``home``: once for their nearest pivot, and once for each whose window they are in.

    Regions of up to REGION_SETS members have one pivot and stay whole.
    """
    large = members.groupBy("region").agg(F.ceil(F.count("*") / REGION_SETS).alias("pivots")).where("pivots > 1")
    whole = members.join(large, "region", "left_anti").withColumns({"pivot": F.lit(0).cast("long"), "home": F.lit(True)})
    split = members.join(large, "region")
    pivots = split.groupBy("region", F.pmod(F.xxhash64("member"), "pivots").alias("bucket")).agg(
        F.min(F.struct("member", "parity")).alias("pivot")
    ).select("region", F.col("pivot.member").alias("pivot"), F.col("pivot.parity").alias("pivot_parity"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            far = np.bitwise_count(parity_matrix(batch.column("parity")) ^ parity_matrix(batch.column("pivot_parity")))
            columns = [batch.column("region"), batch.column("member"), batch.column("pivot"), pa.array(far.sum(axis=1).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["region", "member", "pivot", "far"])

    far = stored(split.select("region", "member", "parity").join(pivots, "region").mapInArrow(
        run, "region long, member long, pivot long, far long"
    ))
    home = far.groupBy("region", "member").agg(F.min(F.struct("far", "pivot")).alias("nearest"))
    differ = (1 - least) / (1 + least) * (1 + 1 / least)  # times the set's size
    inside = far.join(home, ["region", "member"]).join(members, ["region", "member"]).withColumn(
        "home", F.col("pivot") == F.col("nearest.pivot")
    ).where(F.col("home") | (F.col("far") <= F.col("nearest.far") + 2 * differ * F.col("n") + 1e-6))
    return whole.unionByName(inside.select(*whole.columns))


def candidates(members: DataFrame, least: float, every: bool) -> DataFrame:
    """``a`` and ``b``: near members of a region, enough to connect them or, with ``every``, all from different components."""

    def pairs(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        region = Region(pa.Table.from_batches(rows), least)
        found = np.array(list(region.apart_pairs() if every else region.walk()), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found.max(axis=1)), pa.array(found.min(axis=1))], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            region, pivot = batch.column("region").to_numpy(), batch.column("pivot").to_numpy()
            starts = np.flatnonzero((np.diff(region) != 0) | (np.diff(pivot) != 0)) + 1
            for start, end in zip([0, *starts], [*starts, len(region)]):
                if start < end and (region[start], pivot[start]) != last:
                    if rows:
                        yield pairs(rows)
                    last, rows = (region[start], pivot[start]), []
                rows.append(batch.slice(start, end - start))
        if rows:
            yield pairs(rows)

    dealt = voronoi(members, least).repartition("region", "pivot").sortWithinPartitions("region", "pivot", F.desc("home"), "member")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def verified(docs: DataFrame, keys: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` whose texts have a likeness of ``percent`` hundredths or more.

    ``keys`` has the ``key`` of a text for every ``member``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, grams = None, None
        for batch in slices(batches):
            linked, pivots = [], batch.column("b").to_pylist()
            for at, (one, other) in enumerate(zip(utf8_values(batch, "a_text"), utf8_values(batch, "b_text"))):
                if pivots[at] != last:
                    last, grams = pivots[at], shingles(other, size)
                own = shingles(one, size)
                common = len(np.intersect1d(own, grams, assume_unique=True))
                linked.append(100 * common >= percent * (len(own) + len(grams) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    paired = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    wanted = sized(keys.join(paired, "member").select("member", "key"))
    texts = docs.join(wanted, "key").groupBy("member").agg(F.min("text").alias("text"))
    named = [texts.select(F.col("member").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab"]
    return pairs.join(named[0], "a").join(named[1], "b").select("a", "b", "a_text", "b_text").mapInArrow(run, "a long, b long")


def linked_components(docs: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of the members of ``sketched`` that are linked to one with a smaller number."""
    least = percent / 100
    regions = stored(first_regions(sketched))
    members = regions.join(sketched.select("member", "n", "parity"), "member")
    links = stored(verified(docs, sketched, stored(candidates(members.withColumn("component", F.col("member")), least, False)), size, percent))
    known = components(links)
    labelled = members.join(known, members["member"] == known["node"], "left").select(
        *members.columns, F.coalesce("component", "member").alias("component")
    )
    open_ = labelled.groupBy("region").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other")
    apart = labelled.join(open_, "region", "left_semi")
    more = stored(verified(docs, sketched, stored(candidates(apart, least, True)), size, percent))
    return components(links.unionByName(more))


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word n-grams have a Jaccard likeness of ``percent`` hundredths
    or more; ``component_id`` is the smallest key that links lead to, the document's own included. Words are runs of
    anything but ASCII white space, with A-Z in lower case; fewer than ``size`` of them are one n-gram. A document
    without words is linked with nothing, and so is one with a null key, whose ``component_id`` is null. ``key`` must
    be an integer.
    """
    grouped = text_groups(docs, key, text, size, percent)
    return grouped.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def text_groups(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``doc``, ``key`` (a hash of the text), ``n`` and ``component`` for every row.

    Texts are told apart by their hashes, not by the keys of their rows, which may be repeated.
    """
    rows = docs.select(docs[key].cast("long").alias("doc"), F.xxhash64(docs[text]).alias("key"), docs[text].alias("text"))
    sketched = stored(sketches(rows, size, percent / 100))
    sets = sketched.where("n > 0").groupBy("same").agg(
        F.min("doc").alias("first_doc"), F.min(F.when(F.col("cells").isNotNull(), F.col("member"))).alias("member")
    ).where("first_doc is not null").select("member", "first_doc")
    unique = stored(sketched.drop("doc").join(sized(stored(sets)), "member"))
    linked = linked_components(rows, unique, size, percent)
    members = unique.join(linked, unique["member"] == linked["node"], "left").select(
        "same", "first_doc", F.coalesce("component", "member").alias("group")
    )
    smallest = members.groupBy("group").agg(F.min("first_doc").alias("component"))
    classes = members.join(smallest, "group").select("same", "component")
    own = F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc"))
    return sketched.select("doc", "key", "n", "same").join(classes, "same", "left").select("doc", "key", "n", own.alias("component"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows that are near duplicates of one with a smaller key.

    Rows with the same key are judged one by one: each stays if no text like its own has a smaller key.
    """
    groups = text_groups(docs, key, text, size, percent)
    extra = sized(stored(groups.where("component != doc").select("doc", "key").distinct()))
    same_row = (docs[key].cast("long") == extra["doc"]) & (F.xxhash64(docs[text]) == extra["key"])
    return docs.join(extra, same_row, "left_anti").select(*docs.columns)
