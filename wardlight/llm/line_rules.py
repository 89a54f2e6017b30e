"""Quality rules: per-document text statistics and per-host boilerplate line removal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let
from wardlight.llm.arrays import TokenizedTexts
from wardlight.llm.blocks import add_columns, temp_column_name
from wardlight.llm.steps import CheckpointStore
from wardlight.session import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEATED_NGRAM_SIZE = 3


@dataclass(frozen=True)
class FrequentLines:
    """``places`` holds each document's frequent line numbers and lengths, keyed by ``identity``."""

    places: DataFrame
    identity: Column
    text: str


def add_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace statistics columns computed over each full text. Null texts get zero counts.

    Words are split on ASCII whitespace. ``n_words`` counts words, ``word_chars`` their code points
    and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    ``base_failed`` is true if there are fewer than 50 words or over half are in repeated trigrams.
    """
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint"
    )
    non_blank_lines = F.filter(
        _split_lines(F.col(text)), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return add_columns(documents, text, _compute_word_statistics, schema).withColumns(
        {
            "n_dup_lines": n_dup_lines.cast("bigint"),
            "base_failed": F.expr(
                "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
            ),
        }
    )


def find_frequent_lines(
    documents: DataFrame,
    max_documents: int = 20,
    max_fraction: float = 0.05,
    min_documents: int = 4,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> FrequentLines:
    """Find lines with a high document frequency within a host.

    A line is frequent if it appears in more than ``max_documents`` of the host's documents, or in
    at least ``min_documents`` and more than ``max_fraction`` of them. Lines are normalized before
    comparison: lowercased, stripped to letters and digits, and with every number replaced by 0. A
    line that normalizes to an empty string is never frequent. Each line counts once per document,
    and rows with the same key, host and text count as one document. Null hosts form one group.
    """
    host_hash = F.xxhash64(host)
    key_columns = F.xxhash64(key).alias("id"), F.xxhash64(host_hash, text).alias(
        "content"
    )
    keyed_df = documents.select(
        host_hash.alias("host"), *key_columns, F.col(text).alias("text")
    )
    doc_freq = F.col("n")
    doc_count = F.count_distinct("id", "content")
    with CheckpointStore(documents.sparkSession, "lines") as checkpoints:
        lines_df = checkpoints.store(_hash_lines(keyed_df))
        hosts_df = checkpoints.store(
            lines_df.where("number = 0").groupBy("host").agg(doc_count.alias("total"))
        )
        lines_df = lines_df.where("line IS NOT NULL")
        counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("n"))
        candidates_df = checkpoints.store(
            counts_df.where((doc_freq > max_documents) | (doc_freq >= min_documents))
        )
        is_frequent = (doc_freq > max_documents) | (
            doc_freq > max_fraction * F.col("total")
        )
        frequent_df = checkpoints.store(
            candidates_df.join(hosts_df, "host")
            .where(is_frequent)
            .select("host", "line")
        )
        positions_df = (
            lines_df.join(frequent_df, ["host", "line"], "left_semi")
            .groupBy(F.struct("id", "content").alias("identity"))
            .agg(F.collect_set(F.struct("number", "chars")).alias("lines"))
        )
        return FrequentLines(materialize(positions_df), F.struct(*key_columns), text)


def remove_frequent_lines(
    documents: DataFrame,
    frequent_lines: FrequentLines,
    min_retained_fraction: float = 0.5,
    min_retained_chars: int = 100,
) -> DataFrame:
    """Remove frequent lines from the documents they were found in.

    Adds or replaces ``clean_text`` (empty for a null text), ``n_removed_lines``, ``removed_chars``
    and ``depleted``. A document is flagged as ``depleted``, and should be rejected, if it loses
    lines and retains less than ``min_retained_fraction`` or fewer than ``min_retained_chars`` of
    its characters. Texts are shuffled only if the text column or ``clean_text`` is used downstream.
    """
    left_key, right_key, lines_col, length_col = (temp_column_name() for _ in range(4))
    text = F.coalesce(frequent_lines.text, F.lit(""))
    joined_df = documents.withColumns(
        {left_key: frequent_lines.identity, length_col: F.length(text)}
    ).join(
        frequent_lines.places.toDF(right_key, lines_col),
        F.col(left_key) == F.col(right_key),
        "left",
    )
    line_numbers = F.coalesce(F.col(lines_col)["number"], F.array())
    # Count one newline per removed line, capped at the text length in case every line is removed.
    line_chars = F.aggregate(
        lines_col, F.lit(0), lambda acc, line: acc + line["chars"] + 1
    )
    removed_chars = F.least(F.coalesce(line_chars, F.lit(0)), length_col).cast("bigint")
    min_length = F.greatest(
        F.col(length_col) * min_retained_fraction, F.lit(min_retained_chars)
    )
    return joined_df.withColumns(
        {
            "clean_text": let(
                _split_lines(text), lambda lines: _drop_lines(lines, line_numbers)
            ),
            "n_removed_lines": F.size(line_numbers).cast("bigint"),
            "removed_chars": removed_chars,
            "depleted": (removed_chars > 0)
            & (F.col(length_col) - removed_chars < min_length),
        }
    ).drop(left_key, right_key, lines_col, length_col)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(df: DataFrame) -> DataFrame:
    """Return each line's number, length and hash. The hash is null if the normalized line is empty."""
    lines_df = df.select(
        "host", "id", "content", F.posexplode_outer(_split_lines(F.col("text")))
    )
    alphanumeric = F.regexp_replace(F.lower("col"), r"[^\p{L}\p{N}]+", "")
    lines_df = with_columns_evaluated_once(
        lines_df, normal=F.regexp_replace(alphanumeric, r"\p{N}+", "0")
    )
    return lines_df.select(
        "host",
        "id",
        "content",
        F.col("pos").alias("number"),
        F.length("col").alias("chars"),
        F.when(F.col("normal") != "", F.xxhash64("normal")).alias("line"),
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")


def _compute_word_statistics(texts: pa.Array) -> list:
    words = TokenizedTexts(texts)

    def sum_per_text(counts: pa.Array) -> np.ndarray:
        return np.bincount(
            words.rows, counts.to_numpy()[words.codes], len(texts)
        ).astype(np.int64)

    return [
        np.bincount(words.rows, minlength=len(texts)),
        sum_per_text(pc.utf8_length(words.vocabulary)),
        sum_per_text(pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)),
        np.bincount(words.rows[_repeated_ngram_mask(words)], minlength=len(texts)),
    ]


def _repeated_ngram_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, pruning unique prefixes word by word."""
    starts = np.flatnonzero(
        words.rows[: 1 - _REPEATED_NGRAM_SIZE] == words.rows[_REPEATED_NGRAM_SIZE - 1 :]
    )
    prefix_ids = words.rows[starts]
    for offset in range(_REPEATED_NGRAM_SIZE):
        prefix_ids, _ = pd.factorize(
            prefix_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words.rows), bool)
    mask[starts[:, None] + np.arange(_REPEATED_NGRAM_SIZE)] = True
    return mask
