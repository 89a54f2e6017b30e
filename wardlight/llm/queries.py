"""Predefined queries that each apply one operator to a whole table with default settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.bpe import Vocabulary, decode_tokens, encode_texts
from wardlight.llm.corpus import held_out, load
from wardlight.llm.duplicates import find_near_duplicates
from wardlight.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from wardlight.llm.line_rules import (
    find_frequent_lines,
    add_text_statistics,
    remove_frequent_lines,
)
from wardlight.llm.main_text import extract_main_text, train_weights
from wardlight.llm.mixing import balance_sources
from wardlight.llm.quality import ByteNetwork, score_quality, train_quality_model
from wardlight.llm.warc import read_records, write_archive
from wardlight.session import new_scratch_path

QUALITY_SCORE_THRESHOLD = 0.7

# Reference DuckDB SQL that defines the expected results of the queries of the same name.
NEAR_DUPLICATES_SQL = Path(__file__).with_name("near_duplicates.sql").read_text()
QUALITY_RULES_SQL = Path(__file__).with_name("quality_rules.sql").read_text()


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language model on the documents in ``data_dir``, excluding the holdout set."""
    return train_language_model(load(spark, data_dir, "documents").filter(~held_out()))


def build_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(load(spark, data_dir, "documents"), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(load(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up every URL in the index, and return the records' metadata."""
    pages = load(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "pages")
    write_archive(pages, archive_dir)
    return read_records(pages, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample oversized sources and return each document's position, or null if not sampled."""
    return balance_sources(
        load(spark, data_dir, "documents").select("doc_id", "source")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    model = build_language_model(spark, data_dir)
    documents = identify_languages(load(spark, data_dir, "documents"), model)
    return documents.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = encode_texts(load(spark, data_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and ``kept`` flag."""
    documents = load(spark, data_dir, "documents")
    cleaned = remove_frequent_lines(
        add_text_statistics(documents), find_frequent_lines(documents)
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.expr("NOT (base_failed OR depleted)").alias("kept"),
        "n_removed_lines",
        "removed_chars",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = load(spark, data_dir, "pages")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, train_weights(pages)).select(
        "page_id", "url", "text", n_chars
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        load(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
