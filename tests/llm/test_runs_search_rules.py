"""Repeated stretches, ranked search and rule ensembles against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe.llm import periodic_runs, queries, ranked_search, rule_ensemble

DOCS = "doc_id bigint, text string, found string, query string, statistics string, label string"


def periodic_texts() -> list[str | None]:
    """Random words, most texts with passages that repeat once, a few times or for long."""
    random.seed(3)
    texts = []
    for at in range(120):
        n = random.choice((5, 30, 90, 300))
        words = [random.choice("a b c dd ee é".split() if at % 2 else [str(i) for i in range(200)]) for _ in range(n)]
        for _ in range(at % 4):
            start, end = sorted(random.sample(range(n + 1), 2))
            period = random.randint(1, max(1, (end - start) // random.choice((2, 3, 5))))
            words[start:end] = [words[start + i % period] for i in range(end - start)]
        texts.append(" \n".join(words))
    return [*texts, None, "", " \t\n ", "one", "x " * 23, "x " * 24, "a b " * 12 + "a", "nbsp x " * 30, "w " * 30_000]


def all_runs(words: list[str], least: int, periods: int) -> list[tuple[int, int, int]]:
    """Every period is tried at every place."""
    found, n = [], len(words)
    for period in range(1, n // periods + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            stretch = words[start : start + length]
            smallest = not any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if at > start and length >= max(least, periods * period) and smallest:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_symbols_equal_brute_force():
    random.seed(1)
    for _ in range(600):
        symbols = [random.randint(1, random.choice((1, 2, 3, 6))) for _ in range(random.randint(1, 50))]
        assert periodic_runs.runs_of(symbols, 2, 2) == all_runs(symbols, 2, 2)


def test_found_runs_and_collapsed_texts(spark):
    texts = periodic_texts()
    rows = [(i, text, "old", "q", "s", "l") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], DOCS).repartition(3)
    found = periodic_runs.find_runs(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    got = found.collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = all_runs(words, 24, 3) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.found.runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)
    assert periodic_runs.find_runs(docs.where("false")).count() == 0


def test_the_run_with_most_periods_is_named(spark):
    # 25 words with period 2 come before 40 words with period 3; both end whole.
    text = "a b " * 12 + "a " + "k l m " * 13 + "k"
    row = queries.repeated_stretches(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).collect()
    first, none = sorted(row, key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 25, 40, 3, 13333)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)


def ranked(docs: list[tuple], asked: list[tuple], most: int) -> list[tuple]:
    """Scores every document for every text."""
    lower = {c: c + 32 for c in range(65, 91)}

    def terms(text: str | None) -> list[str]:
        return [t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    answers = []
    for name, text in asked:
        scores = []
        for key, c in counted:
            m = 25 + 75 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            scores += [(-score, key)] if score > 0 else []
        answers += [(name, at + 1, key, -score) for at, (score, key) in enumerate(sorted(scores)[:most])]
    return sorted(answers, key=str)


@pytest.mark.parametrize(("at_once", "block", "a_round"), [(128, 8192, 2000), (1, 40, 3), (4, 7, 2000)])
def test_best_documents_equal_brute_force(spark, monkeypatch, at_once, block, a_round):
    monkeypatch.setattr(ranked_search, "QUERIES_A_ROUND", a_round)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", at_once)
    random.seed(9)
    vocabulary = ["the", "The", "of"] * 20 + [f"w{i}" for i in range(150)] + ["é", "É", "x-y", "a_b"]
    texts = [" ".join(random.choices(vocabulary, k=random.choice((1, 8, 40, 200)))) for _ in range(150)]
    texts += [*texts[:20], None, "", " .,! ", "the " * 40_000, "w1"]
    asked = [(i % 7, " ".join(random.choices(vocabulary, k=12))) for i in range(7)]
    asked += [(10, None), (None, "w1 w1 w2"), (12, ""), (13, "unheard")]
    docs = spark.createDataFrame([(i, t, "f", "q", "s", "l") for i, t in enumerate(texts)], DOCS).repartition(2)
    items = spark.createDataFrame(asked, "item_id bigint, text string")
    got = ranked_search.best_documents(docs, items, 5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(list(enumerate(texts)), asked, 5)
    assert ranked_search.best_documents(docs.where("false"), items).count() == 0
    assert ranked_search.best_documents(docs, items.where("false")).count() == 0


def test_rules_tell_good_texts_from_junk_held_out(spark):
    random.seed(4)
    words = ["".join(random.choices("aeionrst", k=random.randint(2, 9))) for _ in range(500)]

    def text(at: int) -> str:
        chosen = random.choices(words, k=random.randint(15, 200))
        junk = (lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: chosen[0])[at % 3]
        return " ".join(map(junk, chosen)) if at % 4 == 0 else " ".join(chosen)

    rows = [(i, text(i), None, "q", "s", None if i % 50 == 1 else str(int(i % 4 != 0))) for i in range(600)]
    docs = rule_ensemble.with_statistics(spark.createDataFrame(rows, DOCS))
    rules = rule_ensemble.fit(docs.where("doc_id < 400"), "label", most_rows=300)
    assert rules.weights
    scored = docs.where("doc_id >= 400").select("doc_id", rules.score().alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert sum((row.score >= 0.5) == (row.doc_id % 4 != 0) for row in scored) >= 0.98 * len(scored)


def test_rules_from_odd_labels(spark):
    texts = [None, "", " \n ", "one", "A! " * 50_000, "é ü"]
    docs = rule_ensemble.with_statistics(spark.createDataFrame([(i, t, "f", "q", "s", "1") for i, t in enumerate(texts)], DOCS))
    assert docs.where("statistics.words = 0").count() == 3
    for labelled, expected in ((docs, 1.0), (docs.where("false"), 0.5), (docs.withColumn("label", F.lit(0)), 0.0)):
        rules = rule_ensemble.fit(labelled, "label")
        assert all(abs(row[0] - expected) < 1e-6 for row in docs.select(rules.score()).collect())
    assert rule_ensemble.with_statistics(docs.where("false")).count() == 0
