"""A byte-level quality classifier: a small convolutional network implemented in numpy.

Each text is split into overlapping chunks. For each chunk, a 1D convolution over byte embeddings is
max-pooled and passed through a hidden layer to produce a logit. The sigmoid of the mean logit is
the document's probability. Training uses a bounded sample; scoring runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import expand_counts
from wardlight.llm.blocks import add_columns

CHUNK_BYTES = 256
CHUNK_STRIDE = 240

_PADDING_TOKEN = 256
_CHUNKS_PER_PASS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    The training sample holds at most ``max_documents`` labelled texts, with at most ``max_chunks``
    evenly spaced chunks from each. With the defaults it stays under 33 MB.
    """

    max_documents: int = 4000
    max_chunks: int = 16
    embedding_size: int = 8
    filter_bytes: int = 4
    filters: int = 24
    hidden_units: int = 32
    steps: int = 500
    documents_per_step: int = 32
    chunks_per_document: int = 3
    learning_rate: float = 0.02
    seed: int = 0


class ByteChunks:
    """Overlapping chunks that cover every byte in a batch of texts.

    The last chunk is aligned to the end of its text. A short or empty text yields one padded chunk.
    """

    def __init__(self, texts: pa.Array):
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        data = b"".join(
            [*texts.cast(pa.large_binary()).to_pylist(), bytes(CHUNK_BYTES)]
        )
        self._windows = sliding_window_view(np.frombuffer(data, np.uint8), CHUNK_BYTES)
        last_offsets = np.maximum(sizes - CHUNK_BYTES, 0)
        self.counts = 1 - (-last_offsets // CHUNK_STRIDE)
        self.rows, chunk_indices = expand_counts(self.counts)
        offsets = np.minimum(chunk_indices * CHUNK_STRIDE, last_offsets[self.rows])
        self._starts = (np.cumsum(sizes) - sizes)[self.rows] + offsets
        self._sizes = sizes[self.rows]

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        tokens = self._windows[self._starts[index]].astype(np.int16)
        tokens[np.arange(CHUNK_BYTES) >= self._sizes[index, None]] = _PADDING_TOKEN
        return tokens


@dataclass(frozen=True)
class ByteNetwork:
    """The network's weights, or gradients of the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = ByteChunks(texts)
        pooled = np.empty((len(chunks.rows), len(self.filters)))
        for start in range(0, len(pooled), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            pooled[batch] = self._responses(self._windows(chunks[batch])).max(axis=2)
        _, logits = self._judge(pooled + self.filter_bias)
        return _sigmoid(np.bincount(chunks.rows, logits) / chunks.counts)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean log loss. All documents must have the same chunk count."""
        chunks_per_document = len(tokens) // len(labels)
        windows = self._windows(tokens)
        feature_maps = self._responses(windows)
        max_indices = feature_maps.argmax(axis=2)
        pooled = (
            np.take_along_axis(feature_maps, max_indices[..., None], 2)[..., 0]
            + self.filter_bias
        )
        activations, logits = self._judge(pooled)

        errors = _sigmoid(logits.reshape(-1, chunks_per_document).mean(axis=1)) - labels
        d_logits = np.repeat(errors / len(tokens), chunks_per_document)
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only through each filter's argmax window.
        chunk_indices = np.arange(len(tokens))[:, None]
        embedding_size = self.embedding.shape[1]
        positions = max_indices[..., None] + np.arange(
            self.filters.shape[1] // embedding_size
        )
        d_embedding = np.zeros_like(self.embedding)
        d_windows = (d_pooled[..., None] * self.filters).reshape(-1, embedding_size)
        np.add.at(
            d_embedding, tokens[chunk_indices[..., None], positions].ravel(), d_windows
        )
        return ByteNetwork(
            embedding=d_embedding,
            filters=np.einsum(
                "cf,cfw->fw", d_pooled, windows[chunk_indices, max_indices]
            ),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ activations,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _windows(self, tokens: np.ndarray) -> np.ndarray:
        """Return the byte embeddings of each convolution window, indexed by chunk and position."""
        embedded = self.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)
        return np.ascontiguousarray(windows[:, :: self.embedding.shape[1]])

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.transpose(0, 2, 1)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return activations, activations @ self.output + self.output_bias


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train the network on the documents labelled 0 or 1 in ``labels``, ignoring other labels.

    Sampling is by a hash of ``key_col``, so the same inputs produce the same model. A document with
    both labels is treated as 0. If only one class is present, the model always predicts that class;
    with no training examples, it always predicts 1 (good).
    """
    texts_df = documents.select(
        F.col(key_col).alias("id"), F.col(text_col).alias("text")
    )
    labels_df = labels.select(
        F.col(key_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(config.max_documents)
    )

    def sample_chunks(batch: pa.Array) -> list:
        chunks = ByteChunks(batch)
        sample_counts = np.minimum(chunks.counts, config.max_chunks)
        rows, sample_indices = expand_counts(sample_counts)
        chunk_indices = (
            (2 * sample_indices + 1) * chunks.counts[rows] // (2 * sample_counts[rows])
        )
        tokens = chunks[
            (np.cumsum(chunks.counts) - chunks.counts)[rows] + chunk_indices
        ]
        return [
            [part.tobytes() for part in np.split(tokens, np.cumsum(sample_counts)[:-1])]
        ]

    examples = add_columns(
        texts_df.join(F.broadcast(sampled_labels), "id"),
        "text",
        sample_chunks,
        "chunks binary",
    )
    sample = (
        examples.groupBy("id", "label").agg(F.max("chunks").alias("chunks")).toArrow()
    )
    sample = sample.sort_by("id")
    chunks = [np.frombuffer(data, np.int16) for data in sample["chunks"].to_pylist()]
    return _fit_network(chunks, sample["label"].to_numpy().astype(np.float32), config)


def score_quality(
    documents: DataFrame, model: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1. Null text is treated as empty."""
    return add_columns(
        documents, text_col, lambda texts: [model.probabilities(texts)], "score double"
    )


def init_network(config: TrainingConfig, initial_logit: float) -> ByteNetwork:
    """Initialize a random network whose zeroed output weights give every text ``initial_logit``."""
    rng = np.random.default_rng(config.seed)
    window_size = config.filter_bytes * config.embedding_size
    weights = [
        rng.normal(0, 0.5, (_PADDING_TOKEN + 1, config.embedding_size)),
        rng.normal(0, window_size**-0.5, (config.filters, window_size)),
        np.full(config.filters, -1.0),
        rng.normal(0, config.filters**-0.5, (config.filters, config.hidden_units)),
        np.zeros(config.hidden_units),
        np.zeros(config.hidden_units),
        np.array([initial_logit]),
    ]
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def _fit_network(
    documents: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train with Adam and linear learning rate decay on random chunks of random documents."""
    if labels.all() or not labels.any():
        return init_network(config, 4.0 if labels.all() else -4.0)
    model = init_network(config, np.log(labels.mean() / (1 - labels.mean())))
    tokens = np.concatenate(documents).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.array([len(chunks) // CHUNK_BYTES for chunks in documents])
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    rng = np.random.default_rng(config.seed)
    moments = {
        name: np.zeros((2, *values.shape)) for name, values in vars(model).items()
    }
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(labels), size=config.documents_per_step)
        doc_indices = batch.repeat(config.chunks_per_document)
        batch_tokens = tokens[
            chunk_offsets[doc_indices] + rng.integers(chunk_counts[doc_indices])
        ]
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in vars(
            model.gradients(batch_tokens, labels[batch])
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            getattr(model, name)[...] -= (
                learning_rate * first_moment / (1 - 0.9**step) / scale
            )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
