"""Allowing and blocking URLs by host and path, longest rule first.

The rules form a trie: first the labels of the host from the right, then the
segments of the path. One walk along a URL finds every rule that fits it; the
last one met is the longest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: A list of rules is broadcast, so it must stay well below the memory of a task.
MAX_RULE_CHARACTERS = 100_000_000

AUTHORITY_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.S)


class Rule(NamedTuple):
    verdict: str
    rule: str  # host, then the path from its first slash


class Node:
    """A host label or path segment; ``starts`` holds rules whose last segment is only the start of the next one."""

    __slots__ = ("children", "rule", "path", "starts")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.rule: Rule | None = None
        self.path: Node | None = None
        self.starts: list[tuple[str, Rule]] = []


def build_trie(rules: Iterable[Rule]) -> Node:
    """Equal rules with both verdicts block. A rule without a slash covers its hosts whatever the path."""
    rules = sorted(rules)  # allow before block, so that block stays
    if sum(len(rule.rule) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules have more than {MAX_RULE_CHARACTERS} characters; join them by host instead")
    root = Node()
    for rule in rules:
        host, slash, path = rule.rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.children.setdefault(label, Node())
        if not slash:
            node.rule = rule
            continue
        node.path = node.path or Node()
        node = node.path
        *segments, last = path.split("/")
        for segment in segments:
            node = node.children.setdefault(segment, Node())
        node.starts = sorted([x for x in node.starts if x[0] != last] + [(last, rule)], key=lambda x: -len(x[0]))
    return root


def longest_in_path(node: Node, path: str) -> Rule | None:
    """The deepest rule whose path ``path`` starts with."""
    best = None
    for segment in path.split("/")[1:]:
        best = next((rule for start, rule in node.starts if segment.startswith(start)), best)
        if (node := node.children.get(segment)) is None:
            break
    return best


def find_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The rule with most host labels, and among those the longest path."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        if (node := node.children.get(label)) is None:
            break
        best = (node.path and longest_in_path(node.path, path)) or node.rule or best
    return best


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def judge_urls(docs: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """``docs`` with a column ``url_verdict``: a struct of host, path, rule and verdict for every row.

    The host lies between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; the path follows up to ``?`` or
    ``#``. A null URL and one without ``://`` have neither. Where no rule fits, ``rule`` is null and the verdict is
    ``default``.
    """
    trie = docs.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for value in urls:
            found = AUTHORITY_AND_PATH.search(value or "")
            host, path = (lower_ascii(found[1]), found[2]) if found else ("", "")
            rule = find_rule(trie.value, host, path)
            rows.append((host, path, rule.rule if rule else None, rule.verdict if rule else default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return docs.withColumn("url_verdict", verdicts(docs[url]))
