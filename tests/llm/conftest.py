"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from studypulse.llm.encoding import Encoding


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token IDs directly with ``tokenizers``, without an EOS token."""
    tokenizer = Tokenizer.from_file(Encoding.standard().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
