"""Corpus pipeline: language ID, quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
language and quality models are trained on the tables in ``sf_dir``. All stages except the last
return only the columns of ``documents``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.bpe import encode_texts
from wardlight.llm.corpus import load
from wardlight.llm.duplicates import drop_near_duplicates
from wardlight.llm.language import identify_languages
from wardlight.llm.mixing import balance_sources
from wardlight.llm.quality import score_quality
from wardlight.llm.queries import (
    QUALITY_SCORE_THRESHOLD,
    load_default_vocabulary,
    build_language_model,
    build_quality_model,
)
from wardlight.llm.steps import stored
from wardlight.session import new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below ``MIN_LANGUAGE_SCORE``, including those with no letters."""
    scored_df = identify_languages(
        docs.select(COLUMNS), build_language_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    scored_df = score_quality(docs.select(COLUMNS), build_quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= QUALITY_SCORE_THRESHOLD).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` per group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, downsampling overrepresented ones to their target weights.

    Rows are sorted by mix position, so any contiguous range follows the target weights.
    """
    mixed_df = balance_sources(docs.select(COLUMNS))
    return mixed_df.filter("position IS NOT NULL").orderBy("position").select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode to the original text.

    Null text produces no tokens. There is no shuffle, so each partition keeps its mix order.
    """
    return encode_texts(
        docs.select(COLUMNS), load_default_vocabulary(), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
