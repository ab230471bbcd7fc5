"""Tests for word splitting, record serialization and connected components."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from riskloom.llm.exchange import serialize_records, deserialize_records
from riskloom.llm.linking import connected_components
from riskloom.llm.texts import WordSpans
from riskloom.runtime import create_local_df
from tests.support import collect_sorted

EDGE_VALUES = st.sampled_from([0, 7, 2**32 - 2, 2**32 - 1, 2**64 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=90)))
def test_splits_words_on_ascii_whitespace(texts):
    spans = WordSpans(texts)
    assert [
        spans.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ] == b" ".join(texts).split()
    assert spans.counts.tolist() == [len(text.split()) for text in texts]


def test_word_fingerprint_depends_on_every_byte():
    middle_bytes = (b"a", b"\0")
    unique_words = {
        bytes(prefix_len) + middle + bytes(suffix_len)
        for prefix_len in range(45)
        for suffix_len in range(45)
        for middle in middle_bytes
    }
    first, second = np.split(
        WordSpans([b" ".join(unique_words), b"\t\n".join(unique_words)]).fingerprints(),
        2,
    )
    assert len(set(first)) == len(unique_words) and (first == second).all()


@settings(deadline=None, database=None)
@given(arrays(np.uint64, array_shapes(min_dims=2, max_dims=2), elements=EDGE_VALUES))
def test_record_serialization_round_trip(records):
    for batch in (
        records,
        records[:, :0],
        np.tile(records, 300),
        np.tile(records, 300)[:, ::-1],
    ):
        np.testing.assert_array_equal(
            deserialize_records(serialize_records(batch)), batch, strict=True
        )


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        sorted(edge, reverse=True)
        for edge in (*pairwise(path), *((leaf, 900) for leaf in range(300, 900)))
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "id long, lower long")
    )
    assert collect_sorted(components_df) == [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 901)
    ]
