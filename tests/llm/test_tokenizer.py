"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, reference_token_ids
from yearahead.llm import tokenizer
from yearahead.llm.tokenizer import BatchEncoder, read_tokenizer

FRAGMENTS = [*" \n\t\r\x85\xa0   \u3000\x1f'asé7!😀", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(read_tokenizer(), end_id=2)


def encode_texts(encoder: BatchEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 2) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_WORDS", 50)
    encoder = BatchEncoder(read_tokenizer(), end_id=0)
    for seed in (0, 1, 0, 2, 1):
        assert encode_texts(encoder, [generate_text(80, seed)]) == [
            reference_token_ids(generate_text(80, seed), 0)
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    encoder = BatchEncoder(
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), end_id=1
    )
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        reference_token_ids(text, 1, name) for text in EDGE_CASE_TEXTS
    ]
