"""Vectorized tokenization and hashing of text blocks, using flat arrays with row indices."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The 64-bit golden ratio constant, which distributes consecutive integers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Dictionary-encoded words of texts split on ASCII whitespace, in their original order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = codes[is_word]
        self.rows: np.ndarray = pc.list_parent_indices(tokens).to_numpy()[is_word]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and those that differ from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def row_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's start offset in the sorted ``row_indices``, plus the final end offset."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times; return the indices and within-group positions."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def sorted_unique_per_row(
    values: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, and return them with their row indices."""
    values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(row_indices)).tolist(), len(row_indices)]
    ):
        values[start:end].sort()
    is_first = run_starts(row_indices, values)
    return values[is_first], row_indices[is_first]


def hash_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice ``values[offsets[i]:offsets[i + 1]]``, or 0 if empty."""
    _, positions = expand_counts(np.diff(offsets))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        splitmix64(values + positions.astype(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])
