"""Prepare a corpus for training: from raw documents to a weighted mix.

``STAGES`` run in turn.  Each takes ``(spark, docs, source_dir)``, where ``docs`` is what the
stage before it kept, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import contamination, language, mixing, near, repeats
from starloom.session import new_run_folder, settings
from starloom.sources.staging import stage
from starloom.sources.tables import read_plain


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    The same holds if no document has a known language to learn from.
    """
    network = language.train(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, network)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near.near_duplicates(docs, shingle=5, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that stand elsewhere too; drop documents of nothing else."""
    cut = repeats.remove_repeats(docs, window=35).where("n_removed = 0 OR n_removed < n_words")
    return _with_text(cut, "kept_text", docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut what repeats ten or more words of a benchmark item; drop documents of nothing else."""
    clean = contamination.decontaminate(docs, read_plain(spark, source_dir, "benchmark"), window=10)
    return _with_text(clean.where("n_hit = 0 OR n_hit < n_words"), "clean_text", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of the mix, with ``taken``: how many of their words it takes, repeats counted."""
    taken = mixing.mix(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("taken").alias("taken"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")


def _with_text(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """The given columns, with the text of another column and its length."""
    new = {"text": F.col(text_col).alias("text"),
           "n_chars": F.length(text_col).cast(docs.schema["n_chars"].dataType).alias("n_chars") if "n_chars" in columns else None}
    return docs.select(*(new.get(c, F.col(c)) for c in columns))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("mix", mix_sources),
]


# Whole texts go to Python and back in most stages.  Batches of this size keep the buffers on both sides small.
BATCH_BYTES = 8 << 20


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = read_plain(spark, source_dir, "documents")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        for number, (_, step) in enumerate(STAGES):
            docs = stage(spark, step(spark, docs, source_dir), os.path.join(folder, str(number)))
    return docs
