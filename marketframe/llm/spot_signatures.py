"""Document fingerprints from spot signatures (SpotSigs).

A spot is a common word, and its signature that word with the content words that
follow it. Running text is full of spots while menus and lists have few, so the
set of a document's signatures stands for its prose. Two sets are compared by
their Jaccard likeness; sets whose lengths differ too much can't be alike and are
never compared.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors: frequent words of English, German, French and Spanish.
ANCHORS = (
    "a and in is of the to was "
    "das den der die ein ist und zu "
    "de des est et la le les un "
    "el en es las los por que y"
).split()
CHAIN = 3
MARK = "\x01"


def one_of(words: list[str]) -> str:
    """A pattern of alternatives, grouped by their first letter."""
    return "|".join(
        f"{first}(?:{'|'.join(sorted((word[1:] for word in same), reverse=True))})"
        for first, same in groupby(sorted(set(words)), key=lambda word: word[0])
    )


def spot_signatures(docs: DataFrame, text: str, into: str, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> DataFrame:
    """``docs`` with an array of 64-bit signatures, each once, in order.

    Words are runs of letters and digits in lower case. An anchor that other anchors follow gives way to the last of
    them. A text without a spot has one signature, of itself; a null or empty text has none.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(docs[text]), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # One anchor a match: a pattern that repeats a group recurses, and long runs of anchors would exhaust the stack.
    marked = F.replace(F.regexp_replace(words, f" ({one_of(anchors)})(?= )", f" $1{MARK}"), F.lit(f"{MARK} "), F.lit(MARK))
    spots = docs.withColumn("__words", F.split(F.btrim(marked), " "))

    def signature(word: Column, at: Column) -> Column:
        after = [F.substring_index(F.get("__words", at + step), MARK, -1) for step in range(1, chain)]
        return F.when(F.contains(word, F.lit(MARK)), F.xxhash64(F.substring_index(word, MARK, -2), *after))

    found = F.sort_array(F.array_distinct(F.array_compact(F.transform("__words", signature))))
    spots = spots.withColumn(into, found)
    whole = F.when(F.length(docs[text]) > 0, F.array(F.xxhash64(docs[text]))).otherwise(F.array().cast("array<bigint>"))
    return spots.withColumn(into, F.when(F.size(into) > 0, F.col(into)).otherwise(whole)).drop("__words")


def fingerprint(signatures: Column) -> Column:
    """The signatures as text, 16 hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets, 1 for two empty ones; 0 without comparing them if their lengths keep it below ``least``."""
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return (
        F.when(longer == 0, 1.0).when((shorter == 0) | (shorter < least * longer), 0.0).when(one == other, 1.0)
        .otherwise(common / (F.size(one) + F.size(other) - common))
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``one``, ``other`` and ``likeness`` of documents with different fingerprints that are alike by ``least`` or more.

    Documents with equal fingerprints count once, by their smallest key. Sets are partitioned by length so that only
    neighbouring partitions can hold a match; in these, a pair must share one of the first signatures of both.
    """
    sets = spot_signatures(docs.select(docs[key].alias("key"), docs[text].alias("text")), "text", "spots")
    sets = sets.where("size(spots) > 0").groupBy("spots").agg(F.min("key").alias("key")).checkpoint()
    size = F.size("spots")
    partition = F.floor(F.log(size) / math.log(1 / least))
    first = F.slice("spots", 1, (size - F.ceil(size * least - 1e-9) + 1).cast("int"))
    probes = sets.select("key", partition.alias("partition"), F.explode(first).alias("spot"))
    others = probes.select(F.col("key").alias("other"), F.explode(F.array(F.col("partition"), F.col("partition") + 1)).alias("partition"), "spot")
    pairs = probes.join(others, ["partition", "spot"]).where("key != other").select(
        F.least("key", "other").alias("one"), F.greatest("key", "other").alias("other")
    ).distinct()
    named = [sets.select(F.col("key").alias(name), F.col("spots").alias(f"{name}_spots")) for name in ("one", "other")]
    alike = likeness(F.col("one_spots"), F.col("other_spots"), least)
    return pairs.join(named[0], "one").join(named[1], "other").select("one", "other", alike.alias("likeness")).where(
        F.col("likeness") >= least
    )
