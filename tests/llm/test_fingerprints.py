"""Test that I-Match fingerprints use only terms in the IDF range and reflect term overlap."""

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_words
from tests.support import make_df, collect_tuples
from wardlight.llm.fingerprints import IMatch, build_lexicon


def make_lexicon(terms):
    return np.sort(
        np.array([xxhash.xxh3_64_intdigest(term) for term in terms], np.uint64)
    )


def compute_fingerprints(spark, texts, lexicon):
    docs_df = documents(spark, texts).withColumn("fingerprint", F.lit(1)).repartition(3)
    results = collect_tuples(
        IMatch().add_fingerprints(docs_df, lexicon), "doc_id", "fingerprint"
    )
    return [fingerprint for _, fingerprint in results]


def test_lexicon_contains_terms_within_idf_range(spark):
    texts = [
        "all Four, two two",
        "all four (two)",
        "all four three",
        "all four three one one",
    ]
    docs_df = documents(spark, [*texts, "all three", None, "", "all"])
    lexicon = build_lexicon(docs_df, math.log(8 / 4.5), math.log(8 / 1.5))
    assert lexicon.tolist() == make_lexicon([b"two", b"three", b"four"]).tolist()


def test_fingerprint_ignores_order_repeats_case_and_non_lexicon_terms(spark):
    words = make_random_words(1, 40)
    variant = [f"{word.upper()}!" for word in reversed(words * 2)] + ["unlisted"]
    texts = [words, variant, words[1:], "few unlisted words", "other unlisted words"]
    fingerprints = compute_fingerprints(
        spark, texts, make_lexicon(word.encode() for word in words)
    )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4
    full_signature, *subset_signatures = fingerprints[0].split("-")
    assert (
        full_signature not in fingerprints[2]
        and sum(signature in fingerprints[2] for signature in subset_signatures) > 20
    )


def test_identical_texts_have_equal_fingerprints_with_empty_lexicon(spark):
    fingerprints = compute_fingerprints(spark, EDGE_CASE_TEXTS * 2, make_lexicon([]))
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )


@pytest.mark.parametrize("size", [40, 4000])
def test_similarity_decreases_as_more_terms_are_replaced(spark, size):
    texts = [
        make_random_words(seed, size)[n_replaced:]
        + make_random_words((seed, "new"), n_replaced)
        for seed in range(20)
        for n_replaced in (0, size // 20, size // 4, size)
    ]
    fingerprints = compute_fingerprints(spark, texts, make_lexicon([]))
    pairs = [
        (n % 4, fingerprints[n - n % 4], fingerprints[n])
        for n in range(len(fingerprints))
    ]
    avg_similarity = F.avg(IMatch().likeness(F.col("one"), F.col("other")))
    means_df = (
        make_df(spark, "step int, one string, other string", pairs)
        .groupBy("step")
        .agg(avg_similarity)
    )
    identical, similar, edited, unrelated = (
        mean for _, mean in collect_tuples(means_df)
    )
    assert (
        identical == 1
        and 0.7 < similar < 0.91
        and 0.35 < edited < 0.6
        and unrelated == 0
    )
