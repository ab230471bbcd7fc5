"""Tests comparing byte-level BPE with tiktoken and a reference implementation."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    add_round_trip_columns,
)
from riskloom.llm.merging import MergeTable, RankQueue, merge_pieces
from riskloom.llm.queries import VOCABULARY_FILE, load_multilingual_tokenizer
from riskloom.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t'sta1\x1c\x85")
            | st.characters(exclude_categories=["Cs"])
        )
    )
)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pre_tokenization_matches_tiktoken_for_all_characters(tokenizer, expected_ids):
    # A contraction stays one token after a letter or number, but its apostrophe is split off after a symbol.
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "'s".join([*characters[start : start + 1024], ""])
        for start in range(0, len(characters), 1024)
    ]
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids.as_py() != expected_ids(text)
    ] == []


def test_encodes_repeated_words_with_mixed_whitespace_and_invalid_utf8(
    tokenizer, expected_ids
):
    # The invalid UTF-8 bytes are synthetic.
    fragments = [
        *map(
            str.encode, [*"   \n\t\x85\u00a0\u2003\u3000'.1\u00e0", "s", "the", "'ll"]
        ),
        b"\xff",
        b"\xc3",
    ]
    rng = random.Random(0)
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert tokenizer.encode(texts).to_pylist() == [
        expected_ids(text.decode(errors="replace")) for text in texts
    ]


def test_very_long_pre_tokens(tokenizer, expected_ids):
    texts = [
        "a" * 30_001,
        "=-" * 9000,
        " " * 5000 + "x",
        "".join(random.Random(0).choices("etaoinsé", k=30_000)),
    ]
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == list(
        map(expected_ids, texts)
    )


def reference_bpe_encode(piece, ranks):
    tokens = [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_reference_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)]
    tokens += [bytes([value]) for value in range(256)]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    pieces = [
        b"a" * 23,
        b"",
        *(bytes(rng.choices(b"aab", k=rng.randint(1, 60))) for _ in range(30)),
    ]
    ids, offsets = merge_pieces(pieces, MergeTable(ranks))
    expected = [reference_bpe_encode(piece, ranks) for piece in pieces]
    assert [
        piece_ids.tolist() for piece_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_rank_queue_pops_lowest_rank_across_bitmap_words():
    queue = RankQueue(300_000)
    queue.push(np.arange(6), np.array([299_999, 4096, 63, 64, 4096, 0]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (0, [5]),
        (63, [2]),
        (64, [3]),
        (4096, [1, 4]),
    ]
    queue.push(np.array([9]), np.array([7]))
    assert (queue.pop()[0], queue.pop()[0], bool(queue)) == (7, 299_999, False)


def test_encode_decode_round_trip_preserves_all_rows(spark, tokenizer, expected_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "<|endoftext|>", random_prose(random.Random(0), 9)]
        ),
        (None, "no id"),
        (0, None),
    ]
    docs_df = documents(spark, rows)
    decoded_rows = decode(encode(docs_df, tokenizer), tokenizer).collect()
    assert sorted(row.decoded.decode() for row in decoded_rows) == sorted(
        text or "" for _, text in rows
    )
    assert all(
        row.token_ids == expected_ids(row.text or "") and row.size == "other"
        for row in decoded_rows
    )

    round_trip_df = add_round_trip_columns(docs_df, tokenizer, keep_ids=True)
    assert get_query_plan(round_trip_df).count("ArrowEvalPython") == 1
    for row in round_trip_df.collect():
        assert row.token_ids == expected_ids(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )
    assert add_round_trip_columns(documents(spark, {}), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = create_local_df(
        spark,
        [(None,), ([0, None],), ([-1],), ([50_256],), ([],), ([0],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(ids_df.coalesce(1), tokenizer).collect()] == [
        None
    ] * 4 + [b"", b"!"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})
