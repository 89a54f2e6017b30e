"""Test that the streaming encoder and decoder match the tokenizers library for any chunking."""

import os
import random
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples
from wardlight.llm.bpe import (
    Decoder,
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
    required_lookahead,
)

TOKENIZER_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
VOCABULARY = Vocabulary.from_file(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(pa.array(VOCABULARY.tokens))

TEXT_FRAGMENTS = [
    *"' \n\t\x1c\x85\xa0sltrev1.é日🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|end",
]
TEXT_FRAGMENTS += ["=" * 150, "ab" * 99]


def unpack_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def cut(sequence, chunk_size):
    return [
        sequence[start : start + chunk_size]
        for start in range(0, len(sequence), chunk_size)
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=14),
    st.integers(1, 40),
)
def test_encoding_is_independent_of_chunk_size(fragments, chunk_size):
    text = "".join(fragments)
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    for chunks in (cut(text, chunk_size), cut(text, 1), [text]):
        assert unpack_ids(b"".join(ENCODER.encode(chunks))) == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=12),
    st.integers(1, 5),
)
def test_decoding_matches_reference_tokenizer(ids, chunk_size):
    chunks = cut(np.array(ids, "<u4").tobytes(), 4 * chunk_size)
    assert "".join(DECODER.decode(chunks)) == LIBRARY.decode(
        ids, skip_special_tokens=False
    )


def test_unbounded_word_is_encoded_incrementally():
    emitted = b"".join(islice(ENCODER.encode(repeat("something" * 10)), 100))
    buffered_chars = 9000 - len("".join(DECODER.decode([emitted])))
    assert 0 < buffered_chars < VOCABULARY.lookahead + 40


def test_input_beyond_lookahead_does_not_change_tokens():
    def apply_merges(merges, text):
        tokens = list(text)
        for pair in merges:
            for i in range(len(tokens)):
                if tuple(tokens[i : i + 2]) == pair:
                    tokens[i : i + 2] = ["".join(pair)]
        return tokens

    assert required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    rng = random.Random(3)
    for _ in range(300):
        vocab, merges = ["a", "b", "c"], []
        for _ in range(8):
            if "".join(pair := (rng.choice(vocab), rng.choice(vocab))) not in vocab:
                vocab.append("".join(pair))
                merges.append(pair)
        text, lookahead = "".join(rng.choices(vocab, k=12)), required_lookahead(merges)
        full_tokens = apply_merges(merges, text)
        for end in range(len(text)):
            prefix_tokens = apply_merges(merges, text[:end])
            n_stable = int(
                np.sum(
                    np.cumsum([len(token) for token in prefix_tokens])
                    <= end - lookahead
                )
            )
            assert prefix_tokens[:n_stable] == full_tokens[:n_stable]


def test_edge_case_documents_round_trip(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn("n_tokens", F.lit("clash"))
    decoded_df = decode_tokens(encode_texts(docs_df, VOCABULARY), VOCABULARY)
    actual = collect_tuples(decoded_df, "doc_id", "token_ids", "n_tokens", "decoded")
    for (_, packed, n_tokens, decoded), text in zip(
        actual, EDGE_CASE_TEXTS, strict=True
    ):
        expected = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert (unpack_ids(packed), n_tokens, decoded) == (
            expected,
            len(expected),
            text or "",
        )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    with pytest.raises(ValueError, match="after using"):
        required_lookahead([("ab", "c"), ("a", "b")])


def test_letter_and_digit_classification_matches_reference_tokenizer():
    # "'s" is one token after a letter or digit, but after a symbol the apostrophe joins the symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.array_equal(
        unpack_ids(b"".join(ENCODER.encode(cut(text, 1000)))), expected
    )
