"""Shingle sets and their one-permutation MinHash signatures.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_sequences,
    hash_strings,
    row_offsets,
    run_starts,
    splitmix64,
    sorted_unique_per_row,
)
from wardlight.llm.blocks import add_columns

_PROBES_PER_PASS = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and locality-sensitive hashing (LSH) bucket keys.

    Shingles are 64-bit hashes of ``width`` consecutive words, after ASCII lowercasing. A shorter
    text yields one shingle; a null text or one without words yields none. Two sets with Jaccard
    similarity ``s`` share no bucket with probability ``(1 - s ** band_size) ** bands``. With the
    defaults this is 2.5e-7 at ``s = 0.75``, and somewhat higher for sets smaller than the signature.
    """

    width: int = 5
    bands: int = 40
    band_size: int = 4

    def add_sets(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``shingles`` column containing each text's full shingle set."""
        return add_columns(documents, text, self._sets, "shingles array<bigint>")

    def add_sketches(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the shingle set's ``size``, 128-bit ``digest`` and LSH ``buckets`` (one per band)."""
        schema = (
            "size bigint, digest struct<high bigint, low bigint>, buckets array<bigint>"
        )
        return add_columns(documents, text, self._sketches, schema)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's shingle hashes, sorted and deduplicated per row, and their row indices."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        n_remaining = row_offsets(words.rows, len(texts))[1:][words.rows] - np.arange(
            len(word_hashes)
        )
        shingles = word_hashes.copy()
        for offset in range(1, self.width):
            shingles *= GOLDEN_GAMMA
            shingles[:-offset] += word_hashes[offset:] * (
                n_remaining[:-offset] > offset
            )
        is_valid = (n_remaining >= self.width) | run_starts(words.rows)
        return sorted_unique_per_row(
            splitmix64(shingles[is_valid]), words.rows[is_valid]
        )

    def signatures(
        self, shingles: np.ndarray, rows: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute each row's signature: the minimum hash in each equal-width bin of the hash range.

        Empty bins are densified by copying the first non-empty bin in a random probe sequence. Each
        bin has its own sequence, which is the same for all sets.
        """
        n_bins = self.bands * self.band_size
        flat_indices = rows * n_bins + _hash_to_bin(shingles, n_bins)
        is_bin_min = run_starts(flat_indices)
        signatures = np.zeros(n_rows * n_bins, np.uint64)
        signatures[flat_indices[is_bin_min]] = shingles[is_bin_min]
        is_filled = np.zeros((n_rows, n_bins), bool)
        is_filled.flat[flat_indices[is_bin_min]] = True
        empty_indices = np.flatnonzero(
            ~is_filled & is_filled.any(axis=1, keepdims=True)
        )
        n_attempts = 0
        while len(empty_indices):
            attempts = np.arange(
                n_attempts,
                n_attempts + min(64, 1 + _PROBES_PER_PASS // len(empty_indices)),
            )
            seeds = np.arange(1, n_bins + 1)[:, None] + attempts * n_bins
            probes = _hash_to_bin(
                splitmix64(seeds.astype(np.uint64) * GOLDEN_GAMMA), n_bins
            )
            bins = empty_indices % n_bins
            candidates = (empty_indices - bins)[:, None] + probes[bins]
            hits = is_filled.ravel()[candidates]
            has_hit = hits.any(axis=1)
            signatures[empty_indices[has_hit]] = signatures[
                candidates[has_hit, hits[has_hit].argmax(axis=1)]
            ]
            empty_indices = empty_indices[~has_hit]
            n_attempts = n_attempts + len(attempts)
        return signatures.reshape(n_rows, n_bins)

    def _sets(self, texts: pa.Array) -> list:
        shingles, rows = self.shingles(texts)
        return [
            pa.ListArray.from_arrays(
                row_offsets(rows, len(texts)), shingles.view(np.int64)
            )
        ]

    def _sketches(self, texts: pa.Array) -> list:
        n_rows = len(texts)
        shingles, rows = self.shingles(texts)
        offsets = row_offsets(rows, n_rows)
        digest_parts = [
            hash_sequences(values, offsets).view(np.int64)
            for values in (shingles, ~shingles)
        ]
        bands = self.signatures(shingles, rows, n_rows).reshape(-1, self.band_size)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), n_rows)
        for values in bands.T:
            buckets = splitmix64(buckets + values)
        return [
            np.diff(offsets),
            pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
            pa.ListArray.from_arrays(
                np.arange(n_rows + 1) * self.bands, buckets.view(np.int64)
            ),
        ]


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(n_bins)) >> 32).view(np.int64)
