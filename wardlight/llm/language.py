"""Word-based language identification with backoff to character n-grams.

The cost of an in-vocabulary word in each language is its negative log frequency in that language.
An out-of-vocabulary word gets the mean cost of its known n-grams, using the largest n with a match.
The language with the lowest total cost is predicted. See Jauhiainen et al., "HeLI, a Word-Based
Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import GOLDEN_GAMMA, expand_counts, run_starts, splitmix64
from wardlight.llm.blocks import add_columns, map_blocks
from wardlight.llm.steps import CheckpointStore

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_MODEL_CELLS = 100_000_000

# Cost of a feature not seen in a language, equivalent to a frequency of one in ten million.
_UNSEEN_FEATURE_PENALTY = 7.0
# Sentinel n-gram size that denotes whole-word features.
_WORD_FEATURE_KIND = 0


@dataclass(frozen=True)
class LanguageModel:
    """``costs[i, j]`` is the cost of the word or n-gram with hash ``features[i]`` in language j."""

    languages: list[str]
    features: np.ndarray
    costs: np.ndarray
    longest_gram: int


def train_language_model(
    examples: DataFrame,
    documents_per_language: int = 3000,
    max_ngram_size: int = 5,
    min_frequency: float = 2e-6,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model from the word and n-gram frequencies of labelled texts.

    About ``documents_per_language`` full texts are sampled per language by hashing ``key``. To
    bound the model size, features are pruned if their relative frequency within their language and
    n-gram size is below ``min_frequency``. Rows with a null or ``und`` label are ignored.
    """
    labelled_df = examples.select(
        F.col(text).alias("text"),
        F.col(label).alias("lang"),
        F.xxhash64(key).alias("draw"),
    ).where(F.col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    doc_count = F.get(
        F.lit([doc_counts[lang] for lang in languages]).cast("array<bigint>"),
        lang_index,
    )
    sample_df = labelled_df.where(F.pmod("draw", doc_count) < documents_per_language)

    def count_features(texts: pa.Array, lang_ids: pa.Array) -> list:
        results = []
        for lang_id in lang_ids.unique().to_pylist():
            words = _TokenizedWords(texts.filter(pc.equal(lang_ids, lang_id)))
            for ngram_size in range(max_ngram_size + 1):
                features, counts = words.count(ngram_size)
                key_columns = (
                    np.full(len(features), value) for value in (lang_id, ngram_size)
                )
                results.append((*key_columns, features, counts))
        return [np.concatenate(column) for column in zip(*results)]

    schema = "language bigint, length bigint, feature bigint, n double"
    partial_df = map_blocks(
        sample_df.select("text", lang_index.alias("language")), count_features, schema
    )
    with CheckpointStore(examples.sparkSession, "languages") as checkpoints:
        counts_df = partial_df.groupBy("language", "length", "feature").agg(
            F.sum("n").alias("n")
        )
        counts_df = checkpoints.store(counts_df)
        totals_df = F.broadcast(
            counts_df.groupBy("language", "length").agg(F.sum("n").alias("total"))
        )
        frequency = F.col("n") / F.col("total")
        vocab_df = counts_df.join(totals_df, ["language", "length"]).where(
            frequency >= min_frequency
        )
        vocab_df = checkpoints.store(
            vocab_df.select("feature", "language", (-F.log10(frequency)).alias("cost"))
        )
        if vocab_df.count() * len(languages) > MAX_MODEL_CELLS:
            raise ValueError(
                "the model is too large to send to the tasks; raise min_frequency"
            )
        hashes, col_indices, values = (
            column.to_numpy() for column in vocab_df.toArrow().columns
        )

    features, row_indices = np.unique(hashes, return_inverse=True)
    costs = np.full(
        (len(features), len(languages)), _UNSEEN_FEATURE_PENALTY, np.float32
    )
    costs[row_indices, col_indices] = values
    return LanguageModel(languages, features, costs, max_ngram_size)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using every word of each text.

    The score is the predicted language's probability, normalized over the model's languages, times
    the fraction of words with at least one known feature, so an unknown script scores 0. Ties are
    broken by language name. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model was trained on no examples.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(model.features), model.costs)
    )
    labels = np.array([*model.languages, UNDETERMINED])
    max_ngram_size = model.longest_gram

    def predict_batch(texts: pa.Array) -> list:
        if len(labels) == 1:
            return [labels.repeat(len(texts)), np.zeros(len(texts))]
        words = _TokenizedWords(texts)
        word_costs, is_known = _compute_word_costs(
            words, *broadcast_model.value, max_ngram_size
        )
        text_costs = np.stack([words.total(column) for column in word_costs.T], axis=1)
        likelihood_ratios = 10.0 ** (text_costs.min(axis=1, keepdims=True) - text_costs)
        n_words = np.diff(words.offsets)
        score = (
            words.total(is_known)
            / np.maximum(n_words, 1)
            / likelihood_ratios.sum(axis=1)
        )
        return [labels[np.where(n_words > 0, text_costs.argmin(axis=1), -1)], score]

    return add_columns(documents, text, predict_batch, "lang_pred string, score double")


def _compute_word_costs(
    words: _TokenizedWords,
    feature_index: pd.Index,
    cost_matrix: np.ndarray,
    max_ngram_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's cost per language and a mask of words with a known feature."""
    costs = np.zeros((len(words.starts), cost_matrix.shape[1]))
    is_known = np.zeros(len(words.starts), bool)
    for ngram_size in (_WORD_FEATURE_KIND, *range(max_ngram_size, 0, -1)):
        word_ids, hashes = words.features(np.flatnonzero(~is_known), ngram_size)
        rows = feature_index.get_indexer(hashes)
        word_ids = word_ids[rows >= 0]
        rows = rows[rows >= 0]
        group_starts = np.flatnonzero(run_starts(word_ids))
        sums = np.add.reduceat(cost_matrix[rows], group_starts, dtype=np.float64)
        costs[word_ids[group_starts]] = (
            sums / np.diff(group_starts, append=len(rows))[:, None]
        )
        is_known[word_ids] = True
    return costs, is_known


class _TokenizedWords:
    """A batch of texts tokenized into lowercase, space-padded runs of Unicode letters and marks.

    Distinct word ``i`` spans ``starts[i]`` to ``ends[i]``. Text ``j`` consists of the words
    ``codes[offsets[j]:offsets[j + 1]]``. Prefix sums give the hash of any span in constant time.
    """

    def __init__(self, texts: pa.Array):
        joined = f" {' '.join(texts.to_pylist())} "
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        lowercase_table, is_letter = _build_char_tables(code_points)
        characters = lowercase_table[code_points]
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(code_points) + 1))
        np.cumsum(characters * self._powers[:-1], out=self._sums[1:])

        word_bounds = np.flatnonzero(np.diff(characters != ord(" ")))
        has_letter = np.logical_or.reduceat(is_letter[code_points], word_bounds[::2])
        starts = word_bounds[::2][has_letter]
        ends = word_bounds[1::2][has_letter] + 2
        text_bounds = np.cumsum([0, *(pc.utf8_length(texts).to_numpy() + 1)])
        self.offsets = np.searchsorted(starts, text_bounds)
        self.codes, unique_hashes = pd.factorize(self._hash(starts, ends))
        representatives = np.empty(len(unique_hashes), np.intp)
        representatives[self.codes] = np.arange(len(starts))
        self.starts = starts[representatives]
        self.ends = ends[representatives]

    def features(
        self, word_ids: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and hash of each n-gram or whole-word feature of the given words."""
        starts = self.starts[word_ids]
        ends = self.ends[word_ids]
        if ngram_size != _WORD_FEATURE_KIND:
            # Skip the padding for unigrams, since a space alone says nothing about the language.
            margin = int(ngram_size == 1)
            indices, positions = expand_counts(
                np.maximum(ends - starts - ngram_size + 1 - 2 * margin, 0)
            )
            word_ids = word_ids[indices]
            starts = starts[indices] + positions + margin
            ends = starts + ngram_size
        return word_ids, (splitmix64(self._hash(starts, ends)) + ngram_size).view(
            np.int64
        )

    def count(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of the given n-gram size and their occurrence counts."""
        word_ids, hashes = self.features(np.arange(len(self.starts)), ngram_size)
        codes, features = pd.factorize(hashes)
        return features, np.bincount(codes, np.bincount(self.codes)[word_ids]).astype(
            float
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        sums = np.add.reduceat(np.append(values[self.codes], 0.0), self.offsets[:-1])
        return np.where(np.diff(self.offsets) > 0, sums, 0.0)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return polynomial span hashes, divided by the starting power to be position-independent."""
        mod_inverse = np.uint64(pow(int(self._powers[-1]), -1, 1 << 64))
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * mod_inverse
        )


def _build_char_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables by code point. Non-word characters map to a space."""
    counts = np.bincount(code_points)
    lowercase_table = np.full(len(counts), ord(" "), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for cp in np.flatnonzero(counts):
        category = unicodedata.category(chr(cp))[0]
        if category in "LM":
            lowercase_table[cp], is_letter[cp] = (
                ord(chr(cp).lower()[0]),
                category == "L",
            )
    return lowercase_table, is_letter
