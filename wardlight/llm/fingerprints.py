"""I-Match fingerprints: hashes of a document's mid-frequency terms.

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range, which
excludes both stop words and typos. A signature is the hash of a document's sorted distinct terms in
the lexicon, or in a random subset of it, so an edit only changes the signatures of the subsets it
affects. See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002),
and Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization" (2004).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.llm.arrays import (
    TokenizedTexts,
    hash_sequences,
    hash_strings,
    row_offsets,
    run_starts,
    splitmix64,
    sorted_unique_per_row,
)
from wardlight.llm.blocks import add_columns, map_blocks
from wardlight.llm.steps import CheckpointStore

MAX_LEXICON_TERMS = 20_000_000

# A signature is 16 hex digits: 4 for the subset ID and 12 for the hash.
_HASH_BITS = 48
_NUMBER_DIGITS = 4


def build_lexicon(
    documents: DataFrame,
    min_idf: float = 2.0,
    max_idf: float = 10.0,
    text_col: str = "text",
) -> np.ndarray:
    """Return the sorted hashes of terms with ``min_idf <= ln(rows / rows with term) <= max_idf``.

    A term is a lowercased word with leading and trailing punctuation stripped. All rows are
    counted, including duplicates and nulls. Regardless of corpus size, the lexicon has at most
    ``exp(max_idf)`` times as many terms as an average document. Raises ``ValueError`` if it is too
    large to broadcast.
    """

    def count_doc_frequencies(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        terms, _ = sorted_unique_per_row(_hash_terms(words)[words.codes], words.rows)
        return list(np.unique(terms.view(np.int64), return_counts=True))

    texts = documents.select(text_col)
    partial_counts = map_blocks(texts, count_doc_frequencies, "term bigint, n bigint")
    terms = partial_counts.groupBy("term").agg(
        F.log(texts.count() / F.sum("n")).alias("idf")
    )
    with CheckpointStore(documents.sparkSession, "lexicon") as steps:
        lexicon_df = steps.store(
            terms.filter(F.col("idf").between(min_idf, max_idf)).select("term")
        )
        if lexicon_df.count() > MAX_LEXICON_TERMS:
            raise ValueError(
                f"the band holds more than {MAX_LEXICON_TERMS} terms; lower max_idf"
            )
        return np.sort(lexicon_df.toArrow()["term"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class IMatch:
    """Computes I-Match fingerprints over configurable subsets of the lexicon.

    The first of the ``broad`` signatures covers the whole lexicon, and the others cover random
    subsets of about ``broad_share`` of it. These tolerate a few changed terms. Larger edits are
    measured by the narrow subsets, a random partition of the lexicon into geometrically growing
    sizes. A document gets signatures for the ``narrow`` smallest subsets in which it has a term, so
    the subsets adapt to its length. A document with fewer than ``min_terms`` lexicon terms falls
    back to all its terms, since all such documents could otherwise match each other.
    """

    broad: int = 4
    broad_share: float = 2 / 3
    narrow: int = 28
    min_terms: int = 5

    def add_fingerprints(
        self,
        documents: DataFrame,
        lexicon: np.ndarray,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add or replace ``output_col`` with the dash-separated signatures of each full text.

        Identical texts get identical fingerprints. Null and blank texts are treated as empty.
        """
        broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

        def fingerprint_batch(texts: pa.Array) -> list:
            return [self._fingerprints(texts, broadcast_lexicon.value)]

        return add_columns(
            documents, text_col, fingerprint_batch, f"`{output_col}` string"
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of subsets on which two fingerprints match, from 0 to 1.

        The score covers the broad subsets and the smallest narrow subsets in which either document
        has a term. It somewhat underestimates the Jaccard similarity of their lexicon terms.
        """
        left_signatures = F.split(left, "-")
        right_signatures = F.split(right, "-")

        def get_subset_ids(signatures: Column) -> Column:
            return F.transform(
                signatures, lambda signature: F.substring(signature, 1, _NUMBER_DIGITS)
            )

        all_ids = F.sort_array(
            F.array_distinct(
                get_subset_ids(F.concat(left_signatures, right_signatures))
            )
        )
        matching_ids = get_subset_ids(
            F.array_intersect(left_signatures, right_signatures)
        )
        return let(
            F.slice(all_ids, 1, self.broad + self.narrow),
            lambda compared_ids: F.size(F.array_intersect(compared_ids, matching_ids))
            / F.size(compared_ids),
        )

    def _fingerprints(self, texts: pa.Array, lexicon: np.ndarray) -> list[str]:
        terms, row_ids = self._signed_terms(texts, lexicon)
        broad = [
            self._broad(terms, row_ids, len(texts), subset_id)
            for subset_id in range(self.broad)
        ]
        narrow, offsets = self._narrow(terms, row_ids, len(texts))
        ends = np.minimum(offsets[1:], offsets[:-1] + self.narrow)
        return [
            (broad_row.tobytes() + narrow[start:end].tobytes()).hex("-", 8)
            for broad_row, start, end in zip(
                np.stack(broad, axis=1).astype(">u8"), offsets, ends
            )
        ]

    def _signed_terms(
        self, texts: pa.Array, lexicon: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms to fingerprint, sorted by hash, and their row IDs."""
        words = TokenizedTexts(texts)
        unique_terms, codes = np.unique(_hash_terms(words), return_inverse=True)
        in_lexicon = lexicon.searchsorted(unique_terms, "right") > lexicon.searchsorted(
            unique_terms
        )
        codes, row_ids = sorted_unique_per_row(
            codes.astype(np.int32)[words.codes], words.rows
        )
        below_min_terms = (
            np.bincount(row_ids[in_lexicon[codes]], minlength=len(texts))
            < self.min_terms
        )
        mask = in_lexicon[codes] | below_min_terms[row_ids]
        return unique_terms[codes[mask]], row_ids[mask]

    def _broad(
        self, terms: np.ndarray, row_ids: np.ndarray, n_rows: int, subset_id: int
    ) -> np.ndarray:
        if subset_id:
            in_subset = splitmix64(terms + subset_id) < self.broad_share * 2**64
            terms = terms[in_subset]
            row_ids = row_ids[in_subset]
        return _pack_signatures(
            np.uint64(subset_id), hash_sequences(terms, row_offsets(row_ids, n_rows))
        )

    def _narrow(
        self, terms: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's non-empty narrow subset signatures, smallest first, and row offsets."""
        subset_ids = (np.log2(terms + 1.0) * self.narrow).astype(np.uint64)
        starts = np.flatnonzero(run_starts(row_ids, subset_ids))
        hashes = hash_sequences(terms, np.append(starts, len(terms)))
        signatures = _pack_signatures(subset_ids[starts] + self.broad, hashes)
        return signatures.astype(">u8"), row_offsets(row_ids[starts], n_rows)


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Normalize and hash each vocabulary word. Punctuation-only words are hashed unchanged."""
    trimmed = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    return hash_strings(pc.if_else(pc.equal(trimmed, ""), words.vocabulary, trimmed))


def _pack_signatures(subset_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (subset_ids << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))
