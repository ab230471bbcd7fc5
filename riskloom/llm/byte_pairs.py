"""Byte-level BPE encoding and decoding using a file of token ranks. No shuffle is required."""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections import defaultdict
from collections.abc import Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.merging import MergeTable, merge_pieces
from riskloom.llm.tables import with_struct_fields
from riskloom.llm.texts import iter_text_chunks, lengths_to_offsets

# The pre-tokenization pattern used by byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ROUND_TRIP_COLUMNS = ("n_tokens", "ids_sha256", "decoded_sha256")

# Each chunk requires one pass over the ranks, so chunks are larger here than for other text operators.
_CHUNK_BYTES = 8 << 20

# Letters and numbers assigned after Unicode 16.0. The regex module recognizes them, but tiktoken splits using 16.0.
_NEWER_UNICODE_CHARS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# The first character class is a fast path that skips the most common scripts.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_CHARS}])")
_UNASSIGNED_CHAR = "\uffff"

# Lookup table of the bytes that can end a UTF-8 whitespace character. Unicode has no whitespace above U+3000.
_WHITESPACE_CHARS = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
_IS_WHITESPACE_END_BYTE = np.isin(
    range(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to follow a non-whitespace character.

    ``SPLIT_PATTERN`` never matches or looks ahead across these boundaries.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    return is_boundary


def _split_at_word_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the words and each text's offset into them."""
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = _find_word_boundaries(np.frombuffer(joined, np.uint8))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _join_at_word_boundaries(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Concatenate adjacent words that meet at a word boundary, returning the segments and each word's byte offset."""
    joined = b"".join(words.to_numpy(zero_copy_only=False))
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    segment_offsets = word_offsets[
        ~_find_word_boundaries(np.frombuffer(joined, np.uint8))[word_offsets]
    ]
    return [
        joined[start:end] for start, end in pairwise(segment_offsets.tolist())
    ], word_offsets


class Tokenizer:
    """A BPE tokenizer defined by a vocabulary and a split pattern. Its size depends on the vocabulary, not the corpus."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, but lacks {missing}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._merges = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens. Characters newer than Unicode 16.0 count as neither letters nor numbers."""
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                _NEWER_UNICODE_PATTERN.sub(_UNASSIGNED_CHAR, text)
            )
        ]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as token ids. With the default pattern, each distinct word is split only once."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._encode(texts)
        words, text_offsets = _split_at_word_boundaries(
            [text.decode(errors="replace").encode() for text in texts]
        )
        dict_encoded = words.dictionary_encode()
        segments, word_offsets = _join_at_word_boundaries(dict_encoded.dictionary)
        ids = self._encode(segments).values
        token_offsets = lengths_to_offsets(
            pc.binary_length(self._tokens).take(ids).to_numpy()
        )
        ids_per_word = pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _encode(self, texts: list[bytes]) -> pa.ListArray:
        """Apply BPE merges once per distinct pre-token, skipping those already in the vocabulary."""
        piece_to_index = defaultdict(count().__next__)
        piece_indices = array("i")
        text_offsets = [0]
        for text in texts:
            piece_indices.extend(
                map(
                    piece_to_index.__getitem__,
                    self.split(text.decode(errors="replace")),
                )
            )
            text_offsets.append(len(piece_indices))
        pieces = [piece.encode() for piece in piece_to_index]
        piece_ranks = np.array(
            [self._ranks.get(piece, -1) for piece in pieces], np.int32
        )
        is_token = piece_ranks >= 0
        # Pieces already in the vocabulary use a single-byte placeholder, which is then overwritten with their id.
        ids, offsets = merge_pieces(
            [b"?" if in_vocab else piece for piece, in_vocab in zip(pieces, is_token)],
            self._merges,
        )
        ids[offsets[:-1][is_token]] = piece_ranks[is_token]

        ids_per_piece = pa.ListArray.from_arrays(offsets, ids).take(
            np.asarray(piece_indices)
        )
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(text_offsets), ids_per_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes; null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = pa.array(
            lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the encoding of the full text without special tokens.

    Null or empty text yields an empty array. Merges of equal rank are applied left to right. Rows are encoded
    independently, so duplicates are kept and empty input yields empty output. An existing ``token_ids`` column is
    overwritten, and all other columns pass through unchanged.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenizer.encode(chunk)
                for _, chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    return docs.withColumn("token_ids", encode_udf(text_col))


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``: the token ids decoded to bytes, which may end partway through a UTF-8 character.

    An empty list yields empty bytes. A null list, a null id or an out-of-vocabulary id yields null.
    """

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode_udf(ids_col))


def add_round_trip_columns(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, and add columns for verifying the round trip.

    Adds ``n_tokens``, ``ids_sha256`` (of the comma-separated decimal ids) and ``decoded_sha256`` (of the decoded
    bytes), plus ``token_ids`` if ``keep_ids`` is set. Edge cases and column name collisions are handled as in ``encode``.
    """
    names = [*ROUND_TRIP_COLUMNS, "token_ids"] if keep_ids else list(ROUND_TRIP_COLUMNS)
    types = ("long", "string", "string", "array<int>")

    def hash_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]
        )

    def round_trip_chunk(chunk: list[bytes]) -> pa.StructArray:
        ids = tokenizer.encode(chunk)
        joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        fields = [
            ids.value_lengths().cast(pa.int64()),
            hash_values(joined_ids),
            hash_values(tokenizer.decode(ids)),
            ids,
        ]
        return pa.StructArray.from_arrays(fields[: len(names)], names)

    @F.arrow_udf(", ".join(map(" ".join, zip(names, types))))
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                round_trip_chunk(chunk)
                for _, chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    return with_struct_fields(docs, round_trip_udf(text_col), names)
