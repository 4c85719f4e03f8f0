"""Packing tokenised documents into sequences of a fixed capacity by linear grouping.

Only the number of pieces of each length matters for a plan, and there are at
most ``capacity`` lengths, so the plan is made from that histogram on Spark's
driver, whatever the size of the corpus:

1. the large pieces, longest first, are cut into groups of equal cardinality,
   and every length is rounded up to the longest of its group;
2. configurations of these few sizes fill sequences as far as they can;
3. the actual pieces take the places of the rounded ones, which leaves gaps;
4. the small pieces go into the tightest gaps that hold them.

Spark then ranks the pieces of each length and every piece finds its place by
length and rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm import bpe
from marketframe.llm.arrow_text import slices


@dataclass
class Run:
    """``count`` sequences alike: the i-th holds, of each (length, rank) in ``slots``, the piece of rank + i."""

    count: int
    gap: int
    slots: tuple[tuple[int, int], ...]

    def split(self, count: int) -> tuple[Run, Run]:
        rest = tuple((length, rank + count) for length, rank in self.slots)
        return Run(count, self.gap, self.slots), Run(self.count - count, self.gap, rest)


class Group:
    """Pieces of neighbouring lengths, rounded up to ``size``; handed out longest first."""

    def __init__(self, size: int):
        self.size, self.left, self.parts = size, 0, []

    def add(self, length: int, rank: int, count: int) -> None:
        self.parts.append((length, rank, count))
        self.left += count

    def take(self, count: int) -> list[tuple[int, int, int]]:
        taken, self.left = [], self.left - count
        while count:
            length, rank, there = self.parts[0]
            now = min(there, count)
            taken.append((length, rank, now))
            self.parts[0] = (length, rank + now, there - now)
            if now == there:
                self.parts.pop(0)
            count -= now
        return taken


def linear_groups(lengths: list[tuple[int, int]], groups: int) -> list[Group]:
    """Groups of equal cardinality from (length, count) pairs, longest first."""
    share = -(-sum(count for _, count in lengths) // groups) if lengths else 0
    made: list[Group] = []
    for length, count in lengths:
        rank = 0
        while rank < count:
            if not made or made[-1].left == share:
                made.append(Group(length))
            now = min(count - rank, share - made[-1].left)
            made[-1].add(length, rank, now)
            rank += now
    return made


def fullest(groups: list[Group], capacity: int) -> list[Group]:
    """The longest piece left and those others that fill its sequence most, by rounded size.

    Sums that can be reached are the bits of an integer; a group enters with
    1, 2, 4, ... pieces, as many as it has and the sequence can hold.
    """
    first = groups[0]
    room = capacity - first.size
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for group in groups:
        most, many = min(group.left - (group is first), room // group.size), 1
        while most > 0:
            now = min(many, most)
            steps.append((reached, group, now))
            reached |= (reached << (now * group.size)) & mask
            most, many = most - now, many * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, [first]
    for before, group, many in reversed(steps):
        if not before >> total & 1:
            chosen += [group] * many
            total -= many * group.size
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 4096, small: float = 1 / 4) -> list[Run]:
    """Runs of sequences that hold every piece counted in ``histogram`` (length to number of pieces) once."""
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    ordered = sorted(((length, count) for length, count in histogram.items() if count), reverse=True)
    runs: dict[int, list[Run]] = defaultdict(list)
    gaps = 0  # bit g is set if there is a run with gap g

    def keep(run: Run) -> None:
        nonlocal gaps
        if run.count:
            runs[run.gap].append(run)
            gaps |= 1 << run.gap

    left = linear_groups([x for x in ordered if x[0] > capacity * small], groups)
    while left:
        chosen = fullest(left, capacity)
        count = min(group.left // chosen.count(group) for group in chosen)
        taken = [group.take(count) for group in chosen]
        left = [group for group in left if group.left]
        while taken[0]:
            now = min(parts[0][2] for parts in taken)
            slots = tuple(parts[0][:2] for parts in taken)
            keep(Run(now, capacity - sum(length for length, _ in slots), slots))
            for parts in taken:
                length, rank, there = parts[0]
                parts[0] = (length, rank + now, there - now)
                if now == there:
                    parts.pop(0)

    for length, count in (x for x in ordered if x[0] <= capacity * small):
        rank = 0
        while rank < count:
            if fitting := gaps >> length:
                gap = length + (fitting & -fitting).bit_length() - 1
                run = runs[gap].pop()
                used, rest = run.split(min(run.count, count - rank))
                if not runs[gap]:
                    gaps &= ~(1 << gap)
                keep(rest)
            else:
                used = Run(max(1, (count - rank) // (capacity // length)), capacity, ())
            keep(Run(used.count, used.gap - length, (*used.slots, (length, rank))))
            rank += used.count
    return [run for gap in sorted(runs) for run in runs[gap]]


def cut(docs: DataFrame, key: str, text: str, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Pieces of every document's ids with ``end_id`` behind them: key, piece, start, length, ids_crc32.

    Only a document longer than ``capacity`` is cut; then all pieces but the first are full. One worker encodes and
    cuts, so no ids pass between two that run side by side.
    """
    definition = bpe.tokenizer_json(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = bpe.word_table(definition), np.array([end_id], dtype="<i4").tobytes()
        for batch in slices(batches):
            rows = []
            for at, value in enumerate(batch.column(1)):
                ids = table.encode(value.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for piece in range(-(-total // capacity)):
                    length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((at, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            at, *columns = (pa.array(x) for x in np.array(rows, dtype=np.int64).reshape(-1, 5).T)
            columns[0] = columns[0].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), *columns], ["key", "piece", "start", "length", "ids_crc32"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, piece int, start long, length long, ids_crc32 long"
    )


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``: 0, 1, ... among those of the same length.

    A length may have a large share of all pieces, so each is ranked in parts and the parts are counted up.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("key", "piece"), F.lit(parts)))
    in_part = Window.partitionBy("length", "part").orderBy("key", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    return (dealt.withColumn("in_part", F.row_number().over(in_part) - 1).join(offsets, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("in_part")).drop("part", "before", "in_part"))


def pack(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Where every piece of every document goes: key, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` and ``length`` are the piece's span in its document's ids (``end_id`` ends each document); ``offset`` is
    its place in the sequence, which has no gaps before its end. A null text has the one id ``end_id``. Rows with a
    null or repeated key are packed each on its own. An empty table gives an empty result.
    """
    pieces = cut(docs, key, text, capacity, end_id, tokenizer).checkpoint()
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, first = [], 0  # length, rank, first sequence and offset of each slot of each run
    for run in plan_sequences(histogram, capacity):
        offset = 0
        for length, rank in run.slots:
            slots.append((length, rank, first, offset))
            offset += length
        first += run.count
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            slot = np.searchsorted(starts, (length << 48) + rank, side="right") - 1
            sequence = table[slot, 2] + rank - table[slot, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(sequence), pa.array(table[slot, 3])],
                [*names, "sequence_id", "offset"],
            )

    names = ["key", "piece", "start", "length", "ids_crc32"]
    places = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
    placed = ranked(pieces).mapInArrow(place, T.StructType([*pieces.select(*names).schema.fields, *places]))
    return placed.withColumnRenamed("key", key)
