"""Test vectorized tokenization, hashing and joins against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmood.llm.batches import chunk_by_size
from cellmood.llm.hashing import HashIndex, mix64
from cellmood.llm.words import NOT_WHITESPACE, Words, hash_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("ab\x00é😀 \n\x0b", max_size=40), min_size=1))
def test_split_matches_regex_without_hash_collisions(texts):
    words = Words.split(pa.array(["before", *texts]).slice(1), NOT_WHITESPACE)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    all_words = sum(expected, [])
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert words.lengths.tolist() == [len(word) for word in all_words]
    assert words.hashes.tolist() == hash_words(all_words).tolist()
    assert len(set(words.hashes.tolist())) == len(set(all_words))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 12)))
def test_hash_index_join_returns_all_matching_pairs(keys, probes):
    pairs = HashIndex(mix64(np.array(keys, np.uint64))).join(
        mix64(np.array(probes, np.uint64))
    )
    expected = [
        (i, j) for i, p in enumerate(probes) for j, key in enumerate(keys) if key == p
    ]
    assert list(zip(*pairs)) == expected


def test_chunks_exceed_size_limit_by_at_most_one_item():
    assert chunk_by_size(np.array([4, 4, 4, 50, 1, 1]), 10) == [(0, 3), (3, 4), (4, 6)]
