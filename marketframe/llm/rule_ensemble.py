"""Judges the quality of texts by weighted rules that can be read.

Decision trees are grown on labelled texts. Every path from a root to a node becomes a rule: bounds
for some statistics of the text. A logistic regression with an L1 penalty gives each rule a weight
and drops most of them. What stays is compiled into one Spark column, so scoring needs neither the
trees nor Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.arrow_text import slices, utf8_values, words_of

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "words", "word_bytes", "symbols", "exclamations", "stops", "capitals", "digits", "distinct", "echoes", "line_words",
    "repeated_lines", "beyond_ascii",
)

#: Labelled rows that the trees and weights are fitted on at most; they are chosen by a hash of the row.
TRAINING_ROWS = 20_000

Rule = tuple[tuple[str, float, float], ...]


def statistics_of(text: bytes) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all are 0 without words."""
    words = words_of(text)
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def share(characters: bytes, of: int) -> float:
        return (size - len(text.translate(None, characters))) / of

    return (
        float(n), sum(map(len, words)) / n, share(SYMBOLS, n), share(b"!", n), share(b".,", n),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", size), share(b"0123456789", size), len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, n / len(lines), 1 - len(set(lines)) / len(lines),
        share(bytes(range(128, 256)), size),
    )


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with a struct ``into`` of the STATISTICS of every whole text; a null text counts as an empty one.

    Beside the number of ``words`` these are: bytes a word, symbols, exclamation marks, full stops and commas a word, the
    shares of capitals, digits and characters beyond ASCII among all bytes, of distinct words, of words that repeat the
    one before and of repeated lines, and the words a line. A column called ``into`` is replaced.
    """
    others = [name for name in docs.columns if name != into]
    at = others.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [pa.array(column, pa.float64()) for column in zip(*map(statistics_of, utf8_values(batch, at)))]
            columns = columns or [pa.array([], pa.float64())] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(columns, names=list(STATISTICS))], [*others, into]
            )

    rows = docs.select(*others)
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, kind)]))


def paths(tree, names: tuple[str, ...]) -> Iterator[Rule]:
    """The rule of every node of a fitted tree but its root: statistic, lower bound (not included) and upper bound."""
    waiting = [(tree._call_java("rootNode"), {})]
    while waiting:
        node, bounds = waiting.pop()
        if bounds:
            yield tuple((name, *bounds[name]) for name in sorted(bounds))
        if node.subtreeDepth() == 0:
            continue
        split = node.split()
        name, threshold = names[split.featureIndex()], split.threshold()
        low, high = bounds.get(name, (float("-inf"), float("inf")))
        waiting.append((node.leftChild(), bounds | {name: (low, min(high, threshold))}))
        waiting.append((node.rightChild(), bounds | {name: (max(low, threshold), high)}))


def holds(rule: Rule, statistics: str) -> Column:
    """Whether a row keeps within all bounds of a rule."""
    bounds = [f"{statistics}.{name} > {low!r}D" for name, low, _ in rule if low > float("-inf")]
    return F.expr(" and ".join(bounds + [f"{statistics}.{name} <= {high!r}D" for name, _, high in rule if high < float("inf")]))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's log odds are the sum of the weights of the rules that hold for it, and ``intercept``."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str = "statistics") -> Column:
        """The chance, from 0 to 1, that the label is 1."""
        odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            odds = odds + F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(
    labelled: DataFrame, label: str, statistics: str = "statistics", most_rows: int = TRAINING_ROWS, trees: int = 20,
    depth: int = 3, penalty: float = 0.001, seed: int = 7,
) -> RuleEnsemble:
    """Rules for ``label`` (0 or 1; null rows don't count) from at most ``most_rows`` rows, chosen by a hash of them.

    Without rows of both labels there are no rules: every text then scores the one label seen, or 0.5 without any.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), f"{statistics}.*").where("label is not null")
    sample = rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(most_rows).checkpoint()
    seen = {row[0] for row in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}[seen.pop()] if seen else 0.0, {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree, STATISTICS)})
    held = sample.select("label", F.struct(*STATISTICS).alias("s")).select(
        "label", *(holds(rule, "s").cast("double").alias(f"rule_{at}") for at, rule in enumerate(rules))
    )
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held.checkpoint())
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(lasso.intercept, {rule: weight for rule, weight in weights if weight})
