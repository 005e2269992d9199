"""Encode batches of text as token ids using a ``tokenizers`` file.

DataFrames store each id sequence as a binary value of little-endian unsigned 32-bit integers, so Spark
can move it without per-id overhead. Read it with ``np.frombuffer(value, ID_TYPE)``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from studypulse.llm.arrays import to_binary_array, to_byte_buffers, offsets_of

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 64
# Lead bytes of UTF-8 characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Resolve ``name`` in ``directory`` (default ``$TOKENIZER_DIR``). The path must be readable on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file and an optional end-of-document token id. No other special tokens are added."""

    path: str
    end_id: int | None = None

    @classmethod
    def standard(cls, directory: str | None = None, end_id: int | None = 2) -> Encoding:
        """Return the 50,257-token byte-level BPE encoding used for the published corpus."""
        return cls(resolve_tokenizer_path("byte_bpe_50k.json", directory), end_id)

    def largest_id(self) -> int:
        """Return the largest token id this encoding can produce."""
        return max(
            self.end_id or 0, *Tokenizer.from_file(self.path).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        ids, offsets = _load_encoder(self.path).encode(texts)
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@cache
def _load_encoder(path: str) -> _TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordEncoder(tokenizer)
        if _supports_per_word_encoding(tokenizer)
        else _TextEncoder(tokenizer)
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never extend back past a word's leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_strings(texts.to_pylist())

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            ids += [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        offsets = offsets_of(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1]), offsets


class _CachedWordEncoder(_TextEncoder):
    """Encoder with a per-word cache. Produces the same ids several times faster by tokenizing only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.ones(256, bool)
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        for token in tokenizer.get_added_tokens_decoder().values():
            self._opens_word[ord(token.content[0])] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, marking spaces and newlines directly before a word."""
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators] = self._opens_word[data[separators + 1]]
        return is_boundary

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            for index, ids in zip(
                cache_misses,
                self._encode_words(distinct_words.take(cache_misses)),
                strict=True,
            ):
                encoded[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = ids
        if len(self._known) > _CACHED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - _CACHED_WORDS * 3 // 4):
                self._known.popitem()
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's token ids. Words are concatenated for encoding, then split using token byte lengths."""
        data, offsets = to_byte_buffers(words)
        can_concat = self._safe_cuts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_STRING] = False
        strings = to_binary_array(data, offsets[np.append(~can_concat, True)]).cast(
            pa.string()
        )
        ids, _ = self._encode_strings(strings.to_pylist())
        bounds = np.searchsorted(offsets_of(self._token_bytes[ids]), offsets)
        return to_binary_array(ids, bounds).to_numpy(zero_copy_only=False)
