"""Test language identification: word scoring with character n-gram backoff for unseen words."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, table
from tests.support import collect_tuples
from wardlight.llm.language import identify_languages, train_language_model

EXAMPLES = {
    "de": "Die Katze schläft auf dem warmen Dach und der Hund wartet in der Küche",
    "en": "The cat is sleeping on the warm roof and the dog is waiting in the kitchen",
    "hi": "बिल्ली गरम छत पर सो रही है",
}


def features(text, ngram_size):
    tokens = regex.findall(r"[\p{L}\p{M}]+", "".join(c.lower()[0] for c in text or ""))
    words = [
        token if ngram_size < 2 else f" {token} "
        for token in tokens
        if regex.search(r"\p{L}", token)
    ]
    if ngram_size == 0:
        return words
    return [
        word[i : i + ngram_size]
        for word in words
        for i in range(len(word) - ngram_size + 1)
    ]


def reference_detect_language(text):
    counts = {
        n: [Counter(features(example, n)) for example in EXAMPLES.values()]
        for n in range(6)
    }
    word_counts = Counter(features(text, 0))
    total_costs = [0.0] * len(EXAMPLES)
    n_matched = 0
    for word, frequency in word_counts.items():
        for n in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, n)
                if any(f in lang_counts for lang_counts in counts[n])
            ]:
                for i, lang_counts in enumerate(counts[n]):
                    costs = [
                        (
                            -math.log10(lang_counts[f] / lang_counts.total())
                            if f in lang_counts
                            else 7
                        )
                        for f in known_features
                    ]
                    total_costs[i] += frequency * sum(costs) / len(costs)
                n_matched += frequency
                break
    if not word_counts:
        return "und", 0.0
    normalizer = sum(10 ** (min(total_costs) - cost) for cost in total_costs)
    return (
        list(EXAMPLES)[total_costs.index(min(total_costs))],
        n_matched / word_counts.total() / normalizer,
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [(n, text, lang) for n, (lang, text) in enumerate(EXAMPLES.items())]
    invalid_records = [
        (7, "unlabelled words", None),
        (None, None, "en"),
        (8, "123", "de"),
    ]
    return train_language_model(table(spark, "documents", records + invalid_records))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        "THE DOG",
        "in",
        "schlafend",
        "waitings, 42 Küchen!",
        "z",
        "छतों",
        "❤️ 1",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).withColumn("score", F.lit("clash")).coalesce(1)
    actual = collect_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    for (_, language, score), text in zip(actual, texts, strict=True):
        expected_language, expected_score = reference_detect_language(text)
        assert (language, score) == (
            expected_language,
            pytest.approx(expected_score, abs=1e-5),
        )


def test_full_text_is_scored_and_unknown_script_scores_zero(spark, model):
    texts = [EXAMPLES["en"] * 500 + EXAMPLES["de"] * 900, "совсем другой алфавит"]
    result_df = identify_languages(documents(spark, texts), model)
    assert collect_tuples(result_df, "doc_id", "lang_pred", "score") == [
        (0, "de", 1.0),
        (1, "de", 0.0),
    ]


def test_language_is_undetermined_without_training_examples(spark):
    unlabelled_df = documents(spark, ["some words"])
    result_df = identify_languages(unlabelled_df, train_language_model(unlabelled_df))
    assert collect_tuples(result_df, "lang_pred", "score") == [("und", 0.0)]
