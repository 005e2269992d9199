"""Test that batch encoding produces the same token IDs as the tokenizers library."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studypulse.llm import encoding
from studypulse.llm.encoding import Encoding, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [*" \n\t\r\xa0\u3000\x85a'7.éの", "  ", "The", "'s", "<|endoftext|>"]


def encode_to_lists(encoder: Encoding, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_prose(1, 5000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert (
        encode_to_lists(Encoding(resolve_tokenizer_path(name), end_id=2), texts)
        == expected
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_splitting_on_word_boundaries_preserves_token_ids(plain_ids, texts):
    expected = [plain_ids(text) for text in texts]
    assert encode_to_lists(Encoding.standard(end_id=None), texts) == expected


def test_cache_overflow_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 50)
    for text in (generate_prose(seed % 2, 400) for seed in range(4)):
        assert encode_to_lists(Encoding.standard(end_id=None), [text]) == [
            plain_ids(text)
        ]
