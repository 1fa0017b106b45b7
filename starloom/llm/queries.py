"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (contamination, fingerprint, language, licences, mixing, near, phrases, quality, repeats, similar,
                          toxicity, urls)
from starloom.llm.labelled import fold
from starloom.llm.neighbours import with_next
from starloom.session import new_run_folder
from starloom.sources.staging import stage
from starloom.sources.tables import read_plain


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as long repeats, and a digest of what is kept."""
    cut = repeats.remove_repeats(read_plain(spark, source_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: distinct word pairs, its group of near copies, and whether it stands for the group."""
    return near.near_duplicates(read_plain(spark, source_dir, "documents"), shingle=2, percent=80)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words that repeat benchmark passages, and the items they come from."""
    found = contamination.decontaminate(read_plain(spark, source_dir, "documents"),
                                        read_plain(spark, source_dir, "benchmark"), window=10)
    return found.selectExpr("doc_id", "n_words", "n_hit", "CAST(size(item_ids) AS BIGINT) AS n_items",
                            "sha2(concat_ws(',', item_ids), 256) AS items_sha256", "n_hit > 0 AS contaminated")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its toxicity, learned from the two thirds of labelled documents not held out."""
    docs, labels = read_plain(spark, source_dir, "documents"), read_plain(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 3) != 1))
    return (toxicity.score(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", F.expr("CAST(score >= 0.7 AS INT) AS predicted")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its quality, learned from the two thirds of labelled documents not held out."""
    stats = stage(spark, quality.statistics(read_plain(spark, source_dir, "documents")),
                  new_run_folder(spark, "text-statistics"))
    model = quality.train(stats, read_plain(spark, source_dir, "labels").where(fold("doc_id", 3) != 1))
    return (quality.score(stats, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", F.expr("CAST(score >= 0.5 AS INT) AS predicted")))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its language, learned from the four fifths of documents not held out."""
    docs = read_plain(spark, source_dir, "documents")
    network = language.train(docs.where(fold("doc_id", 5) != 0))
    return (language.identify(docs.select("doc_id", "text"), network)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words a mix with weighted sources takes."""
    mixed = mixing.mix(read_plain(spark, source_dir, "documents"), weights=(5, 2, 1), total=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decides and the verdict."""
    judged = urls.judge(read_plain(spark, source_dir, "pages").select("page_id", "url"),
                        allow=[("org", "/"), ("com", "/fr/")],
                        block=[("example.org", "/es/"), ("example.org", "/en/1"), ("com", "/de/")])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: licence phrases, where they stand, and the licences they name."""
    return licences.scan(read_plain(spark, source_dir, "documents").select("doc_id", "text")).drop("text")


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint beside that of an edited text and of the next document.

    The edited text ends in the beginning of the next document, by descending id, instead of
    its own last third.
    """
    docs = fingerprint.with_fingerprint(read_plain(spark, source_dir, "documents").selectExpr("doc_id", "coalesce(text, '') AS text"))
    paired = with_next(docs, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"}, tie_col="text")
    edited = paired.selectExpr("doc_id", "CAST(length(text) AS BIGINT) AS n_chars", "fingerprint", "next_fingerprint",
                               "concat(substr(text, 1, length(text) - length(text) DIV 3), substr(next_text, 1, "
                               "CAST(length(text) DIV 3 AS INT))) AS edited")
    both = fingerprint.with_fingerprint(edited, "edited", "edited_fingerprint")
    return both.selectExpr("doc_id", "n_chars", "sha2(edited, 256) AS edited_sha256", "fingerprint", "edited_fingerprint",
                           f"{fingerprint.likeness('fingerprint', 'edited_fingerprint')} AS near_edited",
                           f"{fingerprint.likeness('fingerprint', 'next_fingerprint')} AS near_next")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases of two or three words that belong together most."""
    return phrases.collocations(read_plain(spark, source_dir, "documents"), least=10, cover_percent=50, top=2000)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: distinct runs of five words, and the smallest document it is linked with by 80 % shared runs."""
    return similar.similar_sets(read_plain(spark, source_dir, "documents"), shingle=5, percent=80)
