"""Jobs over a folder of corpus tables: ``documents``, ``pages`` and ``conversations``.

Each job applies one operator to a whole table. Where the operator returns texts
or token ids, the job returns their digests, which are enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    bpe, html_text, jaccard_join, line_dedup, packing, periodic_runs, quality, ranked_search, reply_trees,
    rule_ensemble, spot_signatures, url_filter,
)
from marketframe.llm.stored import stored

SITE_RULES = (
    url_filter.Rule(url_filter.BLOCK, "net/"),
    url_filter.Rule(url_filter.ALLOW, "example.net/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com/de/"),
    url_filter.Rule(url_filter.ALLOW, "org/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: 85 % of the four-word n-grams of a pair are common."""
    return jaccard_join.group_near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's site and section may be used."""
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "url_verdict.*")


def compared_fingerprints(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """Fingerprints of documents and edited copies, with their likeness to these and to the next document's.

    ``docs`` has ``doc_id`` and ``text``; ``edited`` also ``next_id`` and ``edited``.
    """
    spots = spot_signatures.spot_signatures(edited, "text", "spots")
    both = spot_signatures.spot_signatures(spots, "edited", "edited_spots").select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "spots", "edited_spots", spot_signatures.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
    )
    others = spot_signatures.spot_signatures(docs, "text", "next_spots").select(F.col("doc_id").alias("next_id"), "next_spots")
    return both.join(others, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", spot_signatures.fingerprint(F.col("spots")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"), "near_edited",
        spot_signatures.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    both = bpe.round_trip(table(spark, folder, "documents"))
    return both.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048."""
    return packing.pack(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    measured = quality.measure(table(spark, folder, "documents").select("doc_id", "lang", "text"))
    measured = measured.select("doc_id", "lang", "measures").checkpoint()
    judged = quality.judge(measured, quality.perplexity_bands(measured, "lang", 8.0))
    return judged.select("doc_id", "measures.*", quality.fails_counts().alias("base_failed"), "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds: their turns, and the text that a model learns from."""
    formatted = reply_trees.format_trees(reply_trees.threads(turns)).withColumn("turns", reply_trees.read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: reply_trees.unescape(
        F.substring("formatted", s["start"] + 1, s["length"])
    )), "")
    read = formatted.select("tree", "formatted", F.size("turns").cast("long").alias("n_turns"), told.alias("told"), learned.alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"), "n_turns", F.sha2("told", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of every document that repeat the same words, the one with most periods, and digests of all of them and
    of the text without the repetitions. ``docs`` has ``doc_id`` and ``text``."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def more_periods(a: F.Column, b: F.Column) -> F.Column:
        """Whole numbers only, so that equal ratios are equal; then the earlier start and the shorter period win."""
        longer = a["length"] * b["period"] - b["length"] * a["period"]
        earlier = F.when(a["start"] == b["start"], a["period"] - b["period"]).otherwise(a["start"] - b["start"])
        return F.when(longer != 0, -F.signum(longer)).otherwise(F.signum(earlier)).cast("int")

    best = F.get(F.array_sort("found.runs", more_periods), F.lit(0))
    return found.withColumn("best", best).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see what a corpus tells about a test."""
    return ranked_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(rule_ensemble.with_statistics(docs).select("doc_id", "statistics"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    rules = rule_ensemble.fit(measured.where(~held_out).join(labels, "doc_id"), "quality")
    scored = measured.select("doc_id", held_out.alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
