"""Byte-level BPE as a streaming transducer with bounded lookahead.

Later input can change a token only through a chain of merges of increasing rank. The merge list
therefore bounds the lookahead, and an encoder can safely emit any token that ends at least that
many bytes before the end of its input. See Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023).

Token IDs are packed as little-endian unsigned 32-bit integers, as in a training shard. Read them
with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wardlight.llm.blocks import add_columns

# Pre-tokenization splits text into pieces that merges never cross: contractions; runs of letters,
# digits or other symbols, each with an optional leading space; and whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s"
)
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_ID_BYTES = 4
_CHUNK_SIZE = 1 << 14
_PIECE_CACHE_SIZE = 1 << 18
_NO_MERGE_RANK = 1 << 29


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``tokens`` maps each ID to its bytes, and ``byte_ids`` maps each byte to its ID. The merge of
    IDs ``a`` and ``b`` has rank ``ranks[a][b]`` and produces the ID ``products[rank]``.
    ``unassigned`` matches the letters and digits that pre-tokenization treats as symbols.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    products: list[int]
    specials: dict[str, int]
    lookahead: int
    unassigned: re.Pattern[str]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        with open(path, encoding="utf-8") as file:
            return cls.from_json(json.load(file))

    @classmethod
    def from_json(cls, config: dict) -> Vocabulary:
        """Build from parsed ``tokenizers`` JSON, rejecting options that would change the tokens."""
        _check_options(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        specials = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {b: b for b in _PRINTABLE_BYTES} | {
            256 + i: b for i, b in enumerate(non_printable)
        }

        tokens = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for token, token_id in (vocab | specials).items():
            is_special = token in specials
            tokens[token_id] = (
                token.encode()
                if is_special
                else token.translate(byte_decoder).encode("latin-1")
            )
        ranks: list[dict[int, int]] = [{} for _ in tokens]
        for rank, (left, right) in enumerate(merges):
            ranks[vocab[left]][vocab[right]] = rank
        byte_ids = [
            vocab[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ]
        merged_ids = [vocab[left + right] for left, right in merges]
        lookahead = required_lookahead(merges)
        return cls(
            tokens,
            byte_ids,
            ranks,
            merged_ids,
            specials,
            lookahead,
            _unassigned_chars_pattern(),
        )

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces that merges never cross."""
        masked, n_replaced = self.unassigned.subn("#", text)
        if not n_replaced:
            return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in _PRETOKENIZE_PATTERN.finditer(masked)
        ]

    def merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the leftmost lowest-rank merge, and return the resulting token IDs."""
        ranks, merged_ids = self.ranks, self.products
        ids = list(map(self.byte_ids.__getitem__, data))
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE_RANK) for left, right in pairwise(ids)
        ]
        while pair_ranks and (rank := min(pair_ranks)) != _NO_MERGE_RANK:
            pos = pair_ranks.index(rank)
            del pair_ranks[pos], ids[pos]
            ids[pos] = token_id = merged_ids[rank]
            if pos:
                pair_ranks[pos - 1] = ranks[ids[pos - 1]].get(token_id, _NO_MERGE_RANK)
            if pos < len(pair_ranks):
                pair_ranks[pos] = ranks[token_id].get(ids[pos + 1], _NO_MERGE_RANK)
        return ids


def required_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change as more input arrives.

    Apply the merges in order to an input and to any extension of it. Both have the same tokens to
    the left of some boundary. A merge moves the boundary back by the length of its left token, and
    only if its right token is at the boundary. ``depth[t]`` is the furthest back the boundary can
    be with ``t`` at it. This requires all merges producing a token to precede any that use it.
    """
    depth: Counter[str] = Counter()
    used: set[str] = set()
    for left, right in merges:
        if left + right in used:
            raise ValueError(f"the merge list makes {left + right!r} after using it")
        used.update((left, right))
        depth[left] = max(depth[left], depth[right] + len(left))
        depth[left + right] = max(depth[left + right], depth[left])
    return max(depth.values(), default=0)


class Encoder:
    """Streaming encoder from text chunks to packed token IDs, independent of chunk boundaries.

    Between chunks it buffers a few characters and at most the lookahead plus one token of bytes.
    Tokens for short pieces are kept in a fixed-size LRU cache. Special token strings in the text
    are encoded as their special token IDs.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, specials)) or "(?!)")
        self._longest_special = max(map(len, specials), default=1)
        self._remembered = lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: _pack_ids(vocabulary.merge(piece.encode()))
        )
        self._step = max(vocabulary.lookahead, 16)
        self._unsplit = ""
        self._window = b""

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token IDs of one text, each once further input cannot change it."""
        self._unsplit, self._window, buffer = "", b"", ""
        for chunk in chunks:
            buffer += chunk
            buffer = yield from self._scan(
                buffer, len(buffer) - self._longest_special + 1
            )
        yield from self._scan(buffer, len(buffer))
        yield self._split("", final=True)

    def _scan(self, text: str, safe_end: int) -> Iterator[bytes]:
        """Consume text that starts before ``safe_end`` and return the remainder.

        The remainder is held back because it may be the start of a special token.
        """
        start = 0
        for match in self._special.finditer(text):
            if match.start() >= safe_end:
                break
            yield self._split(text[start : match.start()], final=True)
            yield _pack_ids([self._vocabulary.specials[match[0]]])
            start = match.end()
        end = max(start, safe_end)
        yield self._split(text[start:end], final=False)
        return text[end:]

    def _split(self, text: str, final: bool) -> bytes:
        """Pre-tokenize and encode ordinary text. Unless ``final``, the last piece may continue."""
        pieces = self._vocabulary.pieces(self._unsplit + text)
        self._unsplit = partial_piece = ""
        if pieces and not final:
            last = pieces.pop()
            if len(last) > len("'ll"):
                # The last two characters are enough context to match the rest of the run.
                partial_piece, last = last[:-2], last[-2:]
            elif pieces and pieces[-1] == "'":
                last = pieces.pop() + last
            self._unsplit = last
        output = [self._close_piece(pieces.pop(0))] if pieces and self._window else []
        all_cacheable = max(map(len, pieces), default=0) <= self._step
        output += map(self._remembered if all_cacheable else self._any_piece, pieces)
        return b"".join(output) + self._advance(partial_piece.encode())

    def _any_piece(self, piece: str) -> bytes:
        return (
            self._remembered(piece)
            if len(piece) <= self._step
            else self._close_piece(piece)
        )

    def _close_piece(self, suffix: str) -> bytes:
        """Finish the current piece with ``suffix`` and flush its remaining tokens."""
        stable_ids = self._advance(suffix.encode())
        data, self._window = self._window, b""
        return stable_ids + _pack_ids(self._vocabulary.merge(data))

    def _advance(self, data: bytes) -> bytes:
        """Slide the window over more bytes of a piece, and emit the tokens that become stable."""
        stable_ids = []
        vocabulary = self._vocabulary
        lookahead = self._vocabulary.lookahead
        for start in range(0, len(data), self._step):
            self._window += data[start : start + self._step]
            for token_id in (
                vocabulary.merge(self._window) if len(self._window) > lookahead else ()
            ):
                size = len(vocabulary.tokens[token_id])
                if len(self._window) - size < lookahead:
                    break
                stable_ids.append(token_id)
                self._window = self._window[size:]
        return _pack_ids(stable_ids)


class Decoder:
    """Streaming decoder from packed token IDs to text.

    It buffers at most three bytes of an incomplete character. ``tokens`` maps each ID to its bytes.
    Invalid UTF-8 is replaced with U+FFFD, and unknown IDs are dropped.
    """

    def __init__(self, tokens: pa.BinaryArray):
        self._tokens = tokens

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Yield one decoded text, emitting each character as soon as its last byte arrives."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            ids = np.frombuffer(chunk, "<u4", len(chunk) // _ID_BYTES)
            tokens = self._tokens.take(ids[ids < len(self._tokens)])
            yield utf8_decoder.decode(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.decode(b"", final=True)


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding or replacing ``token_ids`` and ``n_tokens``.

    Null text yields no tokens. With ``verify``, a ``round_trip`` column indicates whether the IDs
    decode back to the original text.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    encoder = decoder = None

    def encode_block(block: pa.Array) -> list:
        nonlocal encoder, decoder
        encoder = encoder or Encoder(Vocabulary(**broadcast_vocab.value))
        texts = block.to_pylist()
        encoded = [b"".join(encoder.encode(_iter_chunks(text))) for text in texts]
        columns = [encoded, [len(ids) // _ID_BYTES for ids in encoded]]
        if verify:
            decoder = decoder or Decoder(
                pa.array(broadcast_vocab.value["tokens"], pa.binary())
            )
            decoded = ("".join(decoder.decode(_iter_chunks(ids))) for ids in encoded)
            columns.append(
                [decoded_text == text for decoded_text, text in zip(decoded, texts)]
            )
        return columns

    schema = "token_ids binary, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return add_columns(documents, text_col, encode_block, schema)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token IDs, adding or replacing the ``decoded`` column.

    Special tokens are included in the text. Null decodes to an empty string.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.tokens, pa.binary())
    )

    def decode_block(block: pa.Array) -> list:
        decoder = Decoder(broadcast_tokens.value)
        return [
            ["".join(decoder.decode(_iter_chunks(ids))) for ids in block.to_pylist()]
        ]

    return add_columns(df, ids_col, decode_block, "decoded string")


def _iter_chunks(value: str | bytes) -> Iterator:
    return (
        value[start : start + _CHUNK_SIZE]
        for start in range(0, len(value), _CHUNK_SIZE)
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _unassigned_chars_pattern() -> re.Pattern[str]:
    """Build a pattern for letters and digits known to ``regex`` but unassigned in ``tokenizers``.

    Vocabulary files do not record a Unicode version, so the tables in ``tokenizers`` are the source
    of truth.
    """
    # Imported lazily because executors also load this module and do not need the library.
    from tokenizers import Regex, normalizers

    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumeric = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    unassigned = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumeric
    )
    if not unassigned:
        return re.compile("(?!)")
    code_points = np.fromiter(map(ord, unassigned), int)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # The leading range is a cheap prefilter that skips most text without testing the other ranges.
    return re.compile(f"[{unassigned[0]}-{unassigned[-1]}](?<=[{ranges}])")


def _check_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            t.get(option)
            for t in config.get("added_tokens", [])
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
