"""Conversations from reply trees, formatted for training.

Self-joins that double their reach enumerate the paths from root to leaf, so a
thread of n messages takes log2(n) of them. The paths of a tree are ranked by
score, and each one chosen becomes one conversation in a template whose control
strings can't occur inside a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Control strings of common chat templates, with the backslashes that mark them as ordinary text.
CONTROL = r"(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Puts a backslash into every control string, one more where there are some already; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf`` and ``path``: the ids from the root to each message that nobody replied to.

    ``messages`` has ``tree``, ``id`` and ``parent``. A parent that isn't there counts as none, and replies in a ring
    start at the one that would come twice.
    """
    ids = messages.select("tree", F.col("id").alias("parent"))
    rooted = messages.join(ids.withColumn("there", F.lit(True)), ["tree", "parent"], "left")
    paths = rooted.select(
        "tree", "id", F.when(F.col("there") & (F.col("parent") != F.col("id")), F.col("parent")).alias("above"),
        F.array("id").alias("path"),
    ).checkpoint()
    leaves = paths.select("tree", "id").join(
        paths.select("tree", F.col("above").alias("id")).where("id is not null").distinct(), ["tree", "id"], "left_anti"
    )
    while paths.where("above is not null").limit(1).count():
        upper = paths.select("tree", F.col("id").alias("above"), F.col("above").alias("next"), F.col("path").alias("before"))
        joined = paths.where("above is not null").join(upper, ["tree", "above"]).select(
            "tree", "id", "next", F.array_distinct(F.concat("before", "path")).alias("path"),
        )
        on = joined.select(
            "tree", "id", F.when(~F.array_contains("path", F.col("next")), F.col("next")).alias("above"), "path"
        )
        paths = paths.where("above is null").unionByName(on).checkpoint()
    return paths.join(leaves, ["tree", "id"]).select("tree", F.col("id").alias("leaf"), "path")


def best_paths(paths: DataFrame, messages: DataFrame, branches: int) -> DataFrame:
    """``tree``, ``leaf``, ``at`` and ``id`` of the messages on the ``branches`` best paths of each tree.

    A path's score is the mean of its messages' scores, of which a null counts as 0; ties go to the smaller leaf.
    """
    steps = paths.select("tree", "leaf", F.posexplode("path").alias("at", "id"))
    scores = steps.join(messages.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("mean")
    )
    best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    return steps.join(chosen.select("tree", "leaf"), ["tree", "leaf"])


def format_turns(turns: Column) -> Column:
    """One text from an array of structs with ``role`` and ``text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(turn_head(t), escape(t["text"]), F.lit(TURN_END))), "")


def turn_head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(F.coalesce(turn["role"], F.lit(""))), F.lit("\n"))


def loss_spans(turns: Column, role: str) -> Column:
    """Start (from 0) and length in characters of each text of ``role`` in the formatted conversation."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["end"] + F.length(turn_head(turn))
        length = F.length(escape(turn["text"]))
        own = F.when(turn["role"] == role, F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(none)
        return F.struct((start + length + len(TURN_END)).alias("end"), F.concat(done["spans"], own).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])


def read_turns(formatted: Column) -> Column:
    """The roles and texts that a formatted conversation was made from."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", "$1")).alias("text"),
    ))


def format_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``tree``, ``leaf``, ``formatted`` and ``loss_spans``: the ``branches`` best paths of every reply tree.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``. Of rows with the same tree and id
    the least one counts; those with a null tree or id belong to no conversation.
    """
    given = F.min(F.struct("parent", "score", "role", "text")).alias("given")
    unique = messages.where("tree is not null and id is not null").groupBy("tree", "id").agg(given).select("tree", "id", "given.*")
    steps = best_paths(leaf_paths(unique.select("tree", "id", "parent")), unique, branches)
    turns = steps.join(unique.select("tree", "id", "role", "text"), ["tree", "id"]).groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns")
    )
    return turns.select(
        "tree", "leaf", format_turns(F.col("turns")).alias("formatted"), loss_spans(F.col("turns"), learn_from).alias("loss_spans")
    )


def threads(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as reply trees of one path each: every row answers the one before it.

    Rows of one turn follow each other by role and text; a null turn comes first.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(turns[conversation].alias("tree"), turns[turn].alias("turn"), "role", "text")
    return rows.withColumn("id", F.row_number().over(order)).select(
        "tree", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
