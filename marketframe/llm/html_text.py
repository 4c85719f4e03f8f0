"""Main text of web pages by two passes over their blocks.

A page falls into blocks at its block-level tags. The first pass labels blocks
that speak for themselves: those in menus, footers, forms and the like and those
made of links are out; long ones with as many common words as running text are
in. The second pass gives every block left open, mostly short ones, the label of
its nearest decided neighbours. Article elements that hold most of the running text
speak for their blocks: those are left out only if they stand between two that are out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketframe.llm.arrow_text import slices

#: Comments, elements whose content isn't text, and tags with quoted values.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|select|textarea|button|title|object)(?![\w:-]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+))>|<[!?][^>]*>",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements that hold others and always have an end tag.
HOLDERS = frozenset("article aside details dialog div footer form header main menu nav ol section table ul search".split())
OUTSIDE = frozenset("aside dialog footer form menu nav search".split())
#: Words in a class, id or role that mark a part of the page around the article.
AROUND = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification overlay pagination pager popup promo promoted promotion recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Class names that begin so tell what a container has or lacks, not what it is.
STATES = frozenset("has no not with without".split())
#: Class names of containers of the main text. Beside them, names of several words tell about the layout.
CENTRAL = frozenset("article content entry main post story".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
UNSEEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»)\]]*$")

#: Common words of running text in English, German, French and Spanish.
COMMON = frozenset(
    "a an and are as at be by for from has he in is it of on or that the this to was were which with "
    "auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el los las lo más no para por se su y".split()
)


class Rules(NamedTuple):
    """Limits of the first pass."""

    most_links: float = 0.5  # share of a block's characters in links
    short: int = 70  # characters below which a block is left to the second pass
    common_words: float = 0.2  # least share of common words in running text


class Block(NamedTuple):
    text: str
    linked: float
    in_article: bool
    outside: bool


def names_surroundings(names: Iterable[str]) -> bool:
    """Whether the names of an element say that it lies around the article."""
    parts = [[word for word in re.split(r"[^a-z]+", name) if word] for name in names]
    parts = [words for words in parts if words and words[0] not in STATES and not AROUND.isdisjoint(words)]
    return any(len(words) == 1 for words in parts) or bool(parts) and CENTRAL.isdisjoint(names)


def is_around(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element lies around the article: by its tag, its names, or because nobody sees it."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = " ".join(next(filter(None, found), "") for found in NAMED.findall(attributes)).lower()
    return names_surroundings(names.split()) or bool(UNSEEN.search(attributes))


def blocks_of(page: str) -> Iterator[Block]:
    """The blocks with text, in page order; white space in a block is one space."""
    texts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, outside, in an article
    linked = in_link = last = 0

    def block() -> Iterator[Block]:
        nonlocal linked
        text = "".join(texts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            _, outside, in_article = open_tags[-1]
            yield Block(text, min(1.0, linked / len(text)), in_article, outside)
        texts.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > last:
            texts.append(page[last : found.start()])
            linked += in_link * (found.start() - last)
        last = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = int(not found[2])
        elif tag in ("br", "img") or found[1]:
            texts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            if tag not in HOLDERS:
                continue
            if found[2]:
                if any(tag == holder for holder, _, _ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
            else:
                _, outside, in_article = open_tags[-1]
                outside |= is_around(tag, found[4], in_article)
                open_tags.append((tag, outside, in_article or tag in ("article", "main")))
    texts.append(page[last:])
    linked += in_link * (len(page) - last)
    yield from block()


def has_common_words(text: str, rules: Rules) -> bool:
    words = text.lower().split()
    return sum(word in COMMON for word in words) >= rules.common_words * len(words)


def first_label(block: Block, rules: Rules, known: bool) -> bool | None:
    """Whether a block belongs to the main text, or None if that depends on its neighbours.

    In a language that isn't ``known``, long blocks that end like a sentence are running text. Within an article,
    running text needn't look like it: tables and code have few common words.
    """
    if block.outside or block.linked > rules.most_links:
        return False
    if len(block.text) < rules.short:
        return None
    if has_common_words(block.text, rules) or not known and SENTENCE_END.search(block.text):
        return True
    return None if block.in_article else False


def knows_language(blocks: list[Block], rules: Rules) -> bool:
    """Whether most of what reads like sentences has common words of the languages known here."""
    known = other = 0
    for block in blocks:
        if len(block.text) >= rules.short and block.linked <= rules.most_links:
            if has_common_words(block.text, rules):
                known += len(block.text)
            elif SENTENCE_END.search(block.text):
                other += len(block.text)
    return known >= other


def main_text(page: str, rules: Rules = Rules()) -> str:
    """The main text of an HTML page, its blocks joined by an empty line."""
    blocks = [block for block in blocks_of(page) if not block.outside]
    known = knows_language(blocks, rules)
    labelled = [(block, first_label(block, rules, known)) for block in blocks]
    inside, beside = (sum(len(b.text) for b, label in labelled if label and b.in_article == x) for x in (True, False))
    if any(block.in_article for block in blocks):
        # Articles with less running text than the rest of the page are teasers of others, but for their running text.
        labelled = [(b, label) for b, label in labelled if b.in_article and (label or inside >= beside) or not b.in_article and inside < beside]
    blocks, labels = [b for b, _ in labelled], [label for _, label in labelled]
    before, after = list(labels), list(labels)
    for at in range(1, len(labels)):
        before[at] = labels[at] if labels[at] is not None else before[at - 1]
    for at in range(len(labels) - 2, -1, -1):
        after[at] = labels[at] if labels[at] is not None else after[at + 1]
    readable = True in labels  # otherwise no neighbour can be in
    kept = []
    for at, block in enumerate(blocks):
        near = {before[at], after[at]}
        belongs = near != {False} or not readable if block.in_article else True in near and False not in near
        if labels[at] or labels[at] is None and belongs:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html", into: str = "text", rules: Rules = Rules()) -> DataFrame:
    """``pages`` without the column ``page`` and with ``into``: the main text, empty if there is none.

    A null page counts as an empty one. Nothing is cut off, however long the page.
    """
    others = [name for name in pages.columns if name not in (page, into)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(value or "", rules) for value in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, into])

    schema = T.StructType([*(pages.schema[name] for name in others), T.StructField(into, T.StringType())])
    return pages.select(*others, page).mapInArrow(run, schema)
