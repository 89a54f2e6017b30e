"""Test the byte-level quality classifier: full-text coverage, gradients and training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_words, table
from tests.support import collect_tuples
from wardlight.llm.quality import (
    CHUNK_BYTES,
    ByteNetwork,
    ByteChunks,
    TrainingConfig,
    score_quality,
    train_quality_model,
    init_network,
)


def make_corrupted_text(seed, n_words=60):
    """Return random words with junk symbols appended, for use as low-quality text."""
    return [f"{word}$$$" for word in make_random_words(seed, n_words)]


@pytest.mark.parametrize("size", [4, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_convolution_window_without_crossing_documents(size):
    text = "".join(make_random_words(size, 700))[:size]
    chunks = ByteChunks(pa.array(["BEFORE", text, "", "AFTER"]))
    text_chunks = [
        bytes(row[row < 256].tolist()).decode() for row in chunks[chunks.rows == 1]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 4] in chunk for chunk in text_chunks) for i in range(size)
    )
    assert chunks.counts.tolist() == [1, len(text_chunks), 1, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    initial_model = replace(
        init_network(TrainingConfig(), 0.3), output=rng.normal(size=32)
    )
    model = ByteNetwork(
        *(values.astype(np.float64) for values in vars(initial_model).values())
    )
    texts = pa.array([" ".join(make_random_words(n))[:CHUNK_BYTES] for n in range(3)])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(network):
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in vars(model.gradients(ByteChunks(texts)[:], labels)).items():
        step, weights = rng.normal(size=gradient.shape) * 1e-7, getattr(model, name)
        loss_plus, loss_minus = (
            compute_loss(replace(model, **{name: weights + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_unseen_documents_are_scored_on_full_text(spark):
    train_df = documents(
        spark,
        [make_random_words(n) if n % 3 else make_corrupted_text(n) for n in range(90)]
        + [None],
    )
    label_records = [(n, int(n % 3 > 0)) for n in range(91)] + [
        (5, None),
        (None, 1),
        (999, 0),
        (7, 1),
    ]
    labels_df = table(spark, "labels", label_records)
    model = train_quality_model(
        train_df.union(train_df), labels_df, TrainingConfig(80, steps=80)
    )
    texts = [
        make_random_words("a"),
        make_corrupted_text("b"),
        make_random_words("c", 300) + make_corrupted_text("c", 3000),
        make_corrupted_text("d") + make_random_words("d", 3000),
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "score", F.lit("clash")
    )
    scores = [
        score
        for _, score in collect_tuples(score_quality(docs_df, model), "doc_id", "score")
    ]
    assert [score > 0.5 for score in scores[:4]] == [True, False, False, True]
    assert all(0 <= score <= 1 for score in scores) and scores[4] == pytest.approx(
        scores[5]
    )


@pytest.mark.parametrize(("marks", "good"), [([], True), ([(0, 0)], False)])
def test_score_is_constant_when_a_label_class_is_missing(spark, marks, good):
    docs_df = documents(spark, ["one", "two"])
    model = train_quality_model(docs_df, table(spark, "labels", marks))
    assert (model.probabilities(pa.array(["any", ""])) > 0.7).tolist() == [good, good]
