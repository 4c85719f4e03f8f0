"""Removing lines that a site repeats on many of its pages: menus, notices, calls to subscribe.

A line's share is the number of pages that hold it over that of all pages of the
site. Copies and near copies of a page count as one page, so a page that was crawled
often, or stands there in several versions, doesn't lose its own text.

Near copies are found by sketches, the smallest hashes of the three-word n-grams in
a page's running text. Short lines are left out, as menus make different pages look
alike. Pages that share one of the first hashes are compared with the first
page that has it, not with each other, so the work grows with the pages alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import components, sized
from marketframe.llm.stored import stored

#: Up to so many boilerplate lines of all sites together go to every task; beyond that the pages are joined by site.
BROADCAST_LINES = 500_000
#: Lines with fewer words are no running text.
PROSE_WORDS = 10
#: Hashes in a page's sketch, and how many of them lead to pages to compare it with.
SKETCH, PROBES = 64, 8
#: Pages are near copies if their n-grams have this Jaccard likeness, as their sketches estimate it.
ALIKE = 0.7


def line_keys(text: Column) -> Column:
    """A 64-bit hash of each line without the white space around it; blank lines have none."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(F.btrim(line, F.lit(" \t\r")) != "", F.xxhash64(F.btrim(line, F.lit(" \t\r")))),
    )


def near_copies(pages: DataFrame) -> DataFrame:
    """``page`` and ``original`` for near copies within a site, from ``site``, ``page`` (a hash of ``text``) and ``text``.

    All pages of a group have the same original, which has no row itself. Pages without running text only match exact
    copies.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.split(F.btrim(line, F.lit(" \t\r")), r"\s+"))
    words = pages.withColumn("words", F.flatten(F.filter(lines, lambda line: F.size(line) >= PROSE_WORDS))).where("size(words) > 0")
    grams = F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)))
    sketch = F.slice(F.sort_array(F.array_distinct(grams)), 1, SKETCH)
    sketches = stored(words.select("site", "page", sketch.alias("sketch")).dropDuplicates(["site", "page"]))
    probes = sketches.select("site", "page", F.explode(F.slice("sketch", 1, PROBES)).alias("gram"))
    firsts = probes.groupBy("site", "gram").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = probes.join(firsts, ["site", "gram"]).where("page != first").select("page", "first").distinct()
    by_page = sketches.select("page", "sketch").dropDuplicates(["page"])
    both = pairs.join(by_page, "page").join(by_page.select(F.col("page").alias("first"), F.col("sketch").alias("other")), "first")
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    links = both.where(common >= ALIKE * F.size(least)).select(F.col("page").alias("a"), F.col("first").alias("b"))
    return components(links).select(F.col("node").alias("page"), F.col("component").alias("original"))


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``site`` and ``lines``: hashes of the lines that at least ``min_pages`` and more than ``max_ratio`` of its different
    pages hold.

    A site has at most (lines per page / ``max_ratio``) such lines, however many pages it has.
    """
    pages = docs.select(docs[site].alias("site"), F.xxhash64(docs[text]).alias("page"), docs[text].alias("text")).where(
        "site is not null and text is not null"
    )
    keys = pages.select("site", "page", F.array_distinct(line_keys(F.col("text"))).alias("lines"))
    pages = keys.join(sized(near_copies(pages)), "page", "left").select(
        "site", F.coalesce("original", "page").alias("page"), "lines"
    )
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", "page", F.explode("lines").alias("line"))
    counts = lines.where("line is not null").distinct().groupBy("site", "line").agg(F.count("*").alias("held_by"))
    return (
        counts.where(F.col("held_by") >= min_pages).join(totals, "site").where(F.col("held_by") > max_ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_set("line").alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """``docs`` with the same rows and columns, and texts without the boilerplate lines of their site.

    A line is boilerplate if at least ``min_pages`` different pages and more than ``max_ratio`` of the site's hold it.
    A text without such a line, a null text and the texts of a null site stay as they are; a text of nothing else
    becomes empty.
    """
    common = boilerplate_lines(docs, site, text, max_ratio, min_pages).checkpoint()
    if (common.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_LINES:
        common = F.broadcast(common)
    pages = docs.withColumns({"__site": docs[site], "__text": docs[text]})
    joined = pages.join(common.select(F.col("site").alias("__site"), F.col("lines").alias("__lines")), "__site", "left")
    kept = F.array_join(
        F.transform(
            F.filter(
                F.arrays_zip(F.split("__text", "\n").alias("line"), line_keys(F.col("__text")).alias("key")),
                lambda x: x["key"].isNull() | ~F.array_contains(F.col("__lines"), x["key"]),
            ),
            lambda x: x["line"],
        ),
        "\n",
    )
    touched = F.col("__lines").isNotNull() & F.col("__text").isNotNull()
    return joined.withColumn(text, F.when(touched, kept).otherwise(F.col("__text"))).select(*docs.columns)
