"""Vectorized word splitting and dictionary encoding for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from studypulse.llm.arrays import to_binary_array, to_byte_buffers, offsets_of


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Word boundaries: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t+1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on ASCII whitespace. Texts must not be null."""
        data, text_offsets = to_byte_buffers(texts)
        in_word = np.pad(_is_word_byte(data), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def codes(self, fold_case: bool = False) -> np.ndarray:
        """Return each word's 1-based dictionary code. Codes are only comparable within this batch."""
        return self._encoded(fold_case).indices.to_numpy().astype(
            np.uint64
        ) + np.uint64(1)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a ``(2, n_words)`` array of independent 64-bit word hashes that are stable across batches."""
        encoded = self._encoded(fold_case)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )

    def _encoded(self, fold_case: bool) -> pa.DictionaryArray:
        word_bytes = self.data[_is_word_byte(self.data)]
        if fold_case:
            word_bytes = np.frombuffer(word_bytes.tobytes().lower(), np.uint8)
        return to_binary_array(
            word_bytes, offsets_of(self.ends - self.starts)
        ).dictionary_encode()
