"""Finds the documents that match texts best by their words.

Documents are indexed in blocks of bounded size, one row each: a posting list for every term, with
how much each document adds (its impact). A range-maximum table over every list then tells the
greatest impact of a term among any stretch of the block's documents. The sum of these maxima is
the most that a document of the stretch can score. The search always opens the stretch with the
greatest such bound: it scores the document of the greatest single impact and goes on with the
stretches on both sides of it. It ends when no bound reaches the scores found. So it gives exactly
the best documents.

Impacts and scores are whole numbers, so equal documents score alike on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.arrow_text import slices, utf8_values
from marketframe.llm.range_maximum import RangeMaximum
from marketframe.llm.stored import stored

#: Documents and bytes of text after which a block is closed.
BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 64 << 20
#: A stretch of so few documents is scored at once, which is cheaper than dividing it.
SCORED_AT_ONCE = 128
#: Texts to search for that are worked on together; more go in several rounds, so that what tasks receive has a bound.
QUERIES_A_ROUND = 2_000

#: ASCII letters and digits and all other characters make terms; the rest of ASCII parts them.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

BLOCK = "doc_ids array<bigint>, lengths array<bigint>, terms array<int>, counts array<int>, places array<int>, times array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A to Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


def index_blocks(docs: DataFrame, vocabulary: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per block of documents with a term: their keys and numbers of terms, and for each term of ``vocabulary``
    found (``terms``) the number of documents that hold it (``counts``), which ones (``places``) and how often (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(ids: list[int], lengths: list[int], found: list[Counter]) -> pa.RecordBatch:
        terms = np.fromiter(chain.from_iterable(found), np.int32)
        times = np.fromiter(chain.from_iterable(f.values() for f in found), np.int32)
        places = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
        by_term = np.argsort(terms, kind="stable")
        terms, counts = np.unique(terms, return_counts=True)
        columns = (ids, lengths, terms, counts.astype(np.int32), places[by_term], times[by_term])
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([column], pa.list_(kind)) for column, kind in zip(columns, types)],
            ["doc_ids", "lengths", "terms", "counts", "places", "times"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        ids, lengths, found, size = [], [], [], 0
        for batch in slices(batches):
            for doc_id, value in zip(batch.column(0).to_pylist(), utf8_values(batch, 1)):
                terms = terms_of(value)
                if terms:
                    ids.append(doc_id)
                    lengths.append(len(terms))
                    found.append(Counter(known[term] for term in terms if term in known))
                    size += len(value)
                if len(ids) >= BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                    yield block(ids, lengths, found)
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return docs.select(key, text).mapInArrow(run, BLOCK)


class Block:
    """The posting lists of one block. Documents lie by the term that they hold most often, then by length, so that a
    stretch is in one language and has similar impacts."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        lengths, counts, times = np.array(row["lengths"]), np.array(row["counts"]), np.array(row["times"], np.int64)
        lists = np.repeat(np.arange(len(counts)), counts)
        commonest = np.full(len(lengths), -1)
        by_times = np.argsort(times, kind="stable")
        commonest[row["places"][by_times]] = lists[by_times]
        alike = np.lexsort((lengths, commonest))
        self.doc_ids, self.size = np.array(row["doc_ids"])[alike], len(lengths)
        rank = np.empty(self.size, np.int64)
        rank[alike] = np.arange(self.size)
        # Places in all lists together: document rank within term.
        where = lists * self.size + rank[row["places"]]
        order = np.argsort(where)
        norms = 25 + (75 * lengths * n_docs) // n_terms
        self.where = where[order]
        self.impacts = RangeMaximum(
            ((1_000_000_000 * times) // (1000 * times + 8 * norms[row["places"]]))[order], int(counts.max(initial=1))
        )
        self.lists = dict(zip(row["terms"], range(len(counts))))

    def best(self, weights: dict[int, int], most: int, found: list[tuple[int, int]]) -> None:
        """Adds to the heap ``found`` (score, negative key) the documents that are among its best ``most``.

        ``weights`` gives what one unit of each term's impact counts.
        """
        known = [term for term in weights if term in self.lists]
        if not known:
            return
        starts = np.array([self.lists[term] for term in known]) * self.size
        weight = np.array([weights[term] for term in known])
        impacts, table, where = self.impacts.values, self.impacts, self.where

        def add(scores: np.ndarray, first: int) -> None:
            for at in np.flatnonzero(scores).tolist() if len(found) < most else np.flatnonzero(scores >= found[0][0]).tolist():
                entry = (int(scores[at]), -int(self.doc_ids[first + at]))
                if len(found) < most:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)

        def bounded(low: int, high: int, since: np.ndarray, until: np.ndarray) -> None:
            """Puts documents ``low`` to ``high`` on the heap of open stretches, with their postings of each term."""
            held = np.flatnonzero(since < until)
            if len(held):
                top = table.places(since[held], until[held])
                gains = impacts[top] * weight[held]
                best = gains.argmax()
                heapq.heappush(open_ones, (-int(gains.sum()), low, high, int(where[top[best]] - starts[held[best]]), since, until))

        open_ones: list[tuple] = []
        bounded(0, self.size, np.searchsorted(where, starts), np.searchsorted(where, starts + self.size))
        while open_ones:
            bound, low, high, middle, since, until = heapq.heappop(open_ones)
            if len(found) == most and -bound < found[0][0] or not bound:
                break
            if high - low <= SCORED_AT_ONCE:
                lengths = until - since
                postings = np.repeat(until - lengths.cumsum(), lengths) + np.arange(lengths.sum())
                gains = impacts[postings] * np.repeat(weight, lengths)
                scores = np.zeros(high - low, np.int64)
                np.add.at(scores, where[postings] - np.repeat(starts + low, lengths), gains)
                add(scores, low)
                continue
            here, after = np.searchsorted(where, starts + middle), np.searchsorted(where, starts + middle + 1)
            held = here < after
            add(np.array([(impacts[here[held]] * weight[held]).sum()]), middle)
            bounded(low, middle, since, here)
            bounded(middle + 1, high, after, until)


def _searched(index: DataFrame, queries: list[list[tuple[int, int]]], n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents that each task finds for each query: its place in ``queries``, key and score."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [dict(query) for query in shared.value]
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in slices(batches, 1):
            block = Block({name: batch.column(name)[0].values.to_numpy() for name in batch.schema.names}, n_docs, n_terms)
            for weights, found in zip(asked, best):
                block.best(weights, most, found)
        rows = [(at, -key, score) for at, found in enumerate(best) for score, key in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def best_documents(
    docs: DataFrame, queries: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``most`` documents that score highest for each row of ``queries``: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    With N documents that have a term, holding L terms in all, n of them in this one, a term that occurs tf times in the
    document and in df documents counts ``w * (1000000000 tf div (1000 tf + 8 m))``, where w is
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and m is ``25 + 75 n N div L``; a term that the query repeats counts each
    time. Only scores above 0 are ranked, equal ones by ``doc_id``.

    Null and empty texts have no terms: such documents are never found, such queries find none. Rows of ``queries``
    with the same id are answered one by one. ``queries`` is a stated set; its texts go to every task, by rounds.
    """
    spark = docs.sparkSession
    asked = [
        (row[0], Counter(terms_of((row[1] or "").encode()))) for row in queries.select(query_id, query_text).toLocalIterator()
    ]
    vocabulary = {term: at for at, term in enumerate(sorted(set(chain.from_iterable(terms for _, terms in asked))))}
    index = stored(index_blocks(docs, vocabulary, doc_id, text))
    n_docs, n_terms = index.agg(
        F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    ).first()
    holding = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in holding.collect()}
    ids = T.StructType([T.StructField("query", T.LongType()), T.StructField(query_id, queries.schema[query_id].dataType)])
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    answers = None
    for start in range(0, max(1, len(asked)), QUERIES_A_ROUND):
        part = asked[start : start + QUERIES_A_ROUND]
        weighted = [
            [(vocabulary[term], times * weights[vocabulary[term]]) for term, times in terms.items() if vocabulary[term] in weights]
            for _, terms in part
        ]
        found = _searched(index, weighted, n_docs or 1, n_terms or 1, most)
        names = spark.createDataFrame([(at, name) for at, (name, _) in enumerate(part)], ids)
        ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
        ranked = ranked.join(F.broadcast(names), "query").select(query_id, "rank", F.col("doc_id").alias(doc_id), "score")
        answers = ranked if answers is None else answers.unionByName(ranked)
    return answers
