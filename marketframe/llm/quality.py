"""Quality rules: counts that show junk, and a language model's perplexity within a band for each language.

The model is an interpolated modified Kneser-Ney trigram over the UTF-8 bytes of
the words. Spark counts the trigrams of every text. There are at
most 2**24 of them, so the counts of a corpus of any size fit the driver, and the
finished model is a few sorted arrays of keys and log probabilities that every
task searches.

A text is rejected when its perplexity is far outside the middle half of its
language's texts: above it lies noise, below it lies repetition. Perplexity is
taken per byte and per word with a letter or digit. The second one tells lists and
filler from prose, whatever signs they use: they lack the short common words, and
what stands between or behind their words adds to the cost of these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.arrow_text import slices, utf8_values, words_of
from marketframe.llm.components import sized

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
#: From the first letter or digit of a word to its end.
LETTERED = re.compile(r"[^\W_][^ \t-\r]*")
#: How far the band per word reaches, in quartile distances, and how much wider it is for a text of one word.
WORD_REACH, WORD_NOISE = 3.0, 15.0

MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("log_perplexity", T.DoubleType()), T.StructField("n_lettered", T.LongType())]
    + [T.StructField("word_log_perplexity", T.DoubleType())]
)


class Model(NamedTuple):
    """Natural log probabilities; keys hold one byte of the n-gram in each eight bits, the last one lowest.

    ``backoffs`` belong to contexts: of two bytes, then of one.
    """

    trigrams: np.ndarray
    trigram_logs: np.ndarray
    bigrams: np.ndarray
    bigram_logs: np.ndarray
    bytes_logs: np.ndarray
    contexts: np.ndarray
    context_backoffs: np.ndarray
    byte_backoffs: np.ndarray


def trigram_keys(words: list[bytes]) -> np.ndarray:
    """Keys of all trigrams of a text, which begins and ends with a space."""
    text = np.frombuffer(b"  " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.int32)
    return (text[:-2] << 16) | (text[1:-1] << 8) | text[2:]


def joined(arrays: Iterable[np.ndarray], least: int = 1 << 20) -> Iterator[np.ndarray]:
    """The same items in arrays of ``least`` or more, but for the last."""
    waiting, size = [], 0
    for array in arrays:
        waiting.append(array)
        size += len(array)
        if size >= least:
            yield np.concatenate(waiting)
            waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def trigram_counts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of all texts, sorted, and how often each occurs. Only those that occur take memory."""
    trigrams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for keys in joined(trigram_keys(words) for text in texts if (words := words_of(text))):
        found, times = np.unique(keys, return_counts=True)
        trigrams, at = np.unique(np.concatenate([trigrams, found]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(trigrams)).astype(np.int64)
    return trigrams, counts


def count_trigrams(docs: DataFrame, text: str) -> DataFrame:
    """``trigram`` and ``count`` over all texts; each task adds its own up first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = trigram_counts(value for batch in slices(batches) for value in utf8_values(batch, 0))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["trigram", "count"])

    counted = docs.select(text).mapInArrow(run, "trigram long, count long")
    return counted.groupBy("trigram").agg(F.sum("count").alias("count"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """The discount of each count: modified Kneser-Ney has one for 1, for 2 and for more."""
    once, twice, thrice, four = (max(1, int(np.count_nonzero(counts == n))) for n in (1, 2, 3, 4))
    share = once / (once + 2 * twice)
    by_count = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.clip(by_count, 0.1, [0.9, 1.8, 2.7])[np.minimum(counts, 3) - 1]


def interpolated(contexts: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of n-grams sorted by context, the distinct contexts, and the weight each leaves to ``lower``."""
    there, at = np.unique(contexts, return_inverse=True)
    total, off = np.bincount(at, counts, len(there)), discounts(counts)
    weight = np.bincount(at, off, len(there)) / total
    return (counts - off) / total[at] + weight[at] * lower, there, weight


def fit_model(trigrams: np.ndarray, counts: np.ndarray) -> Model:
    """A model from the counts of all trigrams. Without any, every byte is as likely as the others."""
    if not len(trigrams):
        return Model(*(np.zeros(n) for n in (0, 0, 0, 0)), np.full(256, -np.log(256)), np.zeros(0), np.zeros(0), np.zeros(256))
    order = np.argsort(trigrams)
    trigrams, counts = trigrams[order], counts[order]
    bigrams, preceded = np.unique(trigrams & 0xFFFF, return_counts=True)  # by how many different bytes
    after = np.bincount(bigrams & 0xFF, minlength=256)
    single = 0.99 * after / after.sum() + 0.01 / 256
    pairs, firsts, pair_weight = interpolated(bigrams >> 8, preceded, single[bigrams & 0xFF])
    below = pairs[np.searchsorted(bigrams, trigrams & 0xFFFF)]
    triples, contexts, weight = interpolated(trigrams >> 8, counts, below)
    byte_backoffs = np.zeros(256)
    byte_backoffs[firsts] = np.log(pair_weight)
    return Model(trigrams, np.log(triples), bigrams, np.log(pairs), np.log(single), contexts, np.log(weight), byte_backoffs)


def found_at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in sorted ``keys``, and which of them do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probabilities(model: Model, wanted: np.ndarray) -> np.ndarray:
    """The natural log probability of the last byte of each trigram after the first two."""
    at, seen = found_at(model.trigrams, wanted)
    logs = model.trigram_logs[at] if len(model.trigrams) else np.zeros(len(wanted))
    if not seen.all():
        new = wanted[~seen]
        pair, pair_seen = found_at(model.bigrams, new & 0xFFFF)
        lower = model.byte_backoffs[new >> 8 & 0xFF] + model.bytes_logs[new & 0xFF]
        lower[pair_seen] = model.bigram_logs[pair[pair_seen]]
        context, known = found_at(model.contexts, new >> 8)
        lower[known] += model.context_backoffs[context[known]]
        logs[~seen] = lower
    return logs


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words stand in windows of ``window`` words that the text has twice or more."""
    windows = list(zip(*(words[at:] for at in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, total = Counter(windows), 0, 0
    for at, found in enumerate(windows):
        if times[found] > 1:
            total += at + window - max(covered, at)
            covered = at + window
    return total


def measures(text: bytes, words: list[bytes], cost: float, n_bytes: int) -> tuple:
    """``cost`` is the negative log probability of all ``n_bytes`` that the model predicts."""
    lines = [line for line in text.split(b"\n") if words_of(line)]
    joined, lettered = b"".join(words), len(LETTERED.findall(text.decode()))
    return (
        len(words), len(joined.translate(None, CONTINUATION_BYTES)), sum(map(text.count, [b"%c" % s for s in SYMBOLS])),
        len(lines) - len(set(lines)), repeated_words(words), cost / n_bytes if words else None,
        lettered, cost / max(1, lettered) if words else None,
    )


def corpus_model(docs: DataFrame, text: str = "text") -> Broadcast:
    """The model of all texts of ``docs``, as every task can read it."""
    counts = count_trigrams(docs, text).toPandas()
    return docs.sparkSession.sparkContext.broadcast(fit_model(counts["trigram"].to_numpy(), counts["count"].to_numpy()))


def measure(docs: DataFrame, text: str = "text", into: str = "measures", model: Broadcast | None = None) -> DataFrame:
    """``docs`` with a struct of measures for every row.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their code points, ``n_symbols`` the
    characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_repeat_words``
    the words in five-word windows that occur twice or more, ``n_lettered`` the words with a
    letter or digit. ``log_perplexity`` is per byte, under ``model`` (by default
    that of all texts of ``docs``), and ``word_log_perplexity`` per lettered word; a text without words has neither.
    """
    model = model or corpus_model(docs, text)
    at, kind = docs.columns.index(text), pa.struct([(f.name, pa.int64() if f.dataType == T.LongType() else pa.float64()) for f in MEASURES])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for value in utf8_values(batch, at):
                # One text at a time: arrays of many long texts would stay in the worker's memory.
                words = words_of(value)
                logs = log_probabilities(model.value, trigram_keys(words)) if words else np.zeros(1)
                rows.append(measures(value, words, -float(logs.sum()), len(logs)))
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), kind)]
            struct = pa.StructArray.from_arrays(columns, fields=list(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, into])
        # Idle workers live on beside the tasks of later stages.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, MEASURES)]))


def fails_counts(measures: str = "measures") -> F.Column:
    """Too short to judge (under 10 words), or over a fifth of the words in repeated windows."""
    m = F.col(measures)
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def perplexity_bands(measured: DataFrame, lang: str, reach: float) -> DataFrame:
    """``lang``, and ``low`` and ``high`` per byte and per word: the quartiles of the texts that pass the counts, moved
    out by ``reach`` and WORD_REACH times their distance. Where a language's texts are all alike, the distance counts
    as 0.02 a byte and 0.1 a word at least."""
    good = measured.where(~fails_counts())
    quartiles = good.groupBy(measured[lang].alias("lang")).agg(*(
        F.percentile_approx(f"measures.{name}", [0.25, 0.75], 10_000).alias(name)
        for name in ("log_perplexity", "word_log_perplexity")
    ))

    def band(name: str, prefix: str, reach: float, least: float) -> list[F.Column]:
        low, high = F.col(name)[0], F.col(name)[1]
        apart = F.greatest(high - low, F.lit(least)) * reach
        return [(low - apart).alias(f"{prefix}low"), (high + apart).alias(f"{prefix}high")]

    return quartiles.select(
        "lang", *band("log_perplexity", "", reach, 0.02), *band("word_log_perplexity", "word_", WORD_REACH, 0.1)
    )


def judge(
    measured: DataFrame, bands: DataFrame, lang: str = "lang", into: str = "kept", noise: float = 6.0
) -> DataFrame:
    """``measured`` with a boolean ``into``: it passes the counts, and its perplexity lies in its language's bands.

    The mean over few characters varies more, so the band per byte is wider by ``noise`` / sqrt(characters) on both
    sides, and that per word by WORD_NOISE / sqrt(lettered words). A null language is a language of its own; one without a band has no limits.
    """
    limits = ("low", "high", "word_low", "word_high")
    bands = bands.select(*(F.col(name).alias(f"__{name}") for name in ("lang", *limits)))

    def inside(value: str, prefix: str, noise: float, size: str) -> F.Column:
        wider = noise / F.sqrt(F.greatest(F.col(f"measures.{size}"), F.lit(1)))
        return F.col(f"measures.{value}").between(F.col(f"__{prefix}low") - wider, F.col(f"__{prefix}high") + wider)

    likely = inside("log_perplexity", "", noise, "word_chars") & inside("word_log_perplexity", "word_", WORD_NOISE, "n_lettered")
    judged = measured.join(bands, measured[lang].eqNullSafe(F.col("__lang")), "left")
    passes = ~fails_counts() & F.coalesce(likely, F.lit(True))
    return judged.withColumn(into, passes).drop("__lang", *(f"__{name}" for name in limits))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", reach: float = 8.0) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged; columns may have any names.

    Texts are measured for the bands and again for the verdicts, which costs less than to keep a copy of them.
    """
    names = [f"column_{at}" for at in range(len(docs.columns))]
    text, lang = (names[docs.columns.index(name)] for name in (text, lang))
    rows = docs.toDF(*names)
    model = corpus_model(rows, text)
    bands = perplexity_bands(measure(rows.select(text, lang), text, model=model), lang, reach).checkpoint()
    return judge(measure(rows, text, model=model), sized(bands), lang).where("kept").select(*names).toDF(*docs.columns)
