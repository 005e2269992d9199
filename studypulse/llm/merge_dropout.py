"""Byte-pair encoding (BPE) for a SentencePiece vocabulary, with deterministic hash-based merge dropout.

A priority queue holds candidate merges of adjacent symbols, ordered by best score, then leftmost position.
A dequeued merge is skipped if the hash of the document key, the position and the piece falls below
the dropout rate (based on Provilkov et al., "BPE-Dropout", 2020). Dropout decisions are stateless,
so token ids are identical across tasks, batches and retries.

Text is split into runs between adjacent characters that never occur as a pair in any piece. Runs are
independent, so merging can be vectorised with NumPy across all short runs in a batch.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from studypulse.llm.arrays import to_byte_buffers, mix, offsets_of
from studypulse.llm.encoding import ID_TYPE

_SPACE_MARKER = "▁"
_WIDTHS = (1, 4, 8, 16, 32, 64)
_POSITION_BITS = 6
_NO_MERGE = np.iinfo(np.int32).max
_ABSORBED = -1
_PROBE_TEXT = " The  ﬁrst\tunbelievable 1234 tokenizations,\nsaid Zoë: 梦 🜁 "


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than prepending a space."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self._size = model.vocab_size()
        self._unknown = model.unk_id()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(self._size)
            if not any(is_special(id_) for is_special in special_checks)
        ]
        pieces = {
            model.id_to_piece(id_).replace(_SPACE_MARKER, " "): id_
            for id_ in normal_ids
        }

        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        id_to_bytes = {id_: piece.encode() for piece, id_ in pieces.items()}
        id_to_bytes |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self._size)], pa.large_binary()
        )
        self._lengths = np.ones(self._size, np.int32)
        self._lengths[normal_ids] = list(map(len, pieces))
        self._ranks = np.unique(
            [-model.get_score(id_) for id_ in range(self._size)], return_inverse=True
        )[1]
        self._letter_ids = np.full(0x110000, self._unknown, np.int32)
        codepoint_to_id = {
            ord(piece): id_ for piece, id_ in pieces.items() if len(piece) == 1
        }
        self._letter_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

        self._merges = {
            pieces[piece[:split]] * self._size + pieces[piece[split:]]: id_
            for piece, id_ in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._merge_index = pd.Index(list(self._merges), np.int64)
        # Append a sentinel for index -1, which get_indexer returns for a missing pair.
        self._merged = np.array([*self._merges.values(), _ABSORBED], np.int32)
        self._urgency = np.append(
            self._ranks[self._merged[:-1]] << _POSITION_BITS, _NO_MERGE
        ).astype(np.int32)
        inner_pairs = {
            pair
            for piece in pieces
            for pair in pairwise(piece)
            if pair[0] in pieces and pair[1] in pieces
        }
        self._inner_pairs = pd.Index(
            [pieces[left] * self._size + pieces[right] for left, right in inner_pairs]
        )

        probe_ids, _ = self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0.0)
        if self._unknown in self._byte_ids or probe_ids.tolist() != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} must be a byte-pair model with byte fallback that does not normalise text."
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``keys`` holds a random 64-bit key per text."""
        texts = [text and f" {text}" for text in texts]
        offsets = offsets_of(np.fromiter(map(len, texts), np.int64))
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self._letter_ids[codepoints]
        # The position's salt plus the piece id uniquely identifies a merge within a text.
        salts = np.repeat(
            keys - (offsets[:-1] * self._size).astype(np.uint64), np.diff(offsets)
        )
        salts += np.arange(0, len(symbols) * self._size, self._size, dtype=np.uint64)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise(_WIDTHS):
            run_mask = (lengths > prev_width) & (lengths <= width)
            self._merge_short_runs(
                symbols, salts, starts[run_mask], lengths[run_mask], dropout
            )
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_long_run(
                symbols[bounds[run] : bounds[run + 1]],
                salts[bounds[run] : bounds[run + 1]],
                dropout,
            )
        return self._with_byte_fallback(symbols, codepoints, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to texts, skipping control ids and replacing invalid UTF-8 with U+FFFD."""
        data, bounds = to_byte_buffers(self._spellings.take(ids))
        byte_strings = (
            data[start:end].tobytes() for start, end in pairwise(bounds[offsets])
        )
        return [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _merge_short_runs(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge runs in place. Each run's queue is a column of packed (rank, position) keys, popped smallest first."""
        queues = np.full((lengths.max(initial=1), len(starts)), _NO_MERGE, np.int32)
        candidate_ids = np.empty(len(symbols), np.int32)
        prev_lengths = np.ones(len(symbols), np.int8)

        def enqueue_merges(
            runs: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            merge_idx = self._merge_index.get_indexer(
                self._pair(symbols[left], symbols[right])
            )
            positions = left - starts[runs]
            queues[positions, runs], candidate_ids[left] = (
                self._urgency[merge_idx] | positions,
                self._merged[merge_idx],
            )

        for position in range(len(queues) - 1):
            runs = np.flatnonzero(lengths > position + 1)
            enqueue_merges(runs, starts[runs] + position, starts[runs] + position + 1)
        while len(runs := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)):
            positions = best[runs] & ((1 << _POSITION_BITS) - 1)
            queues[positions, runs] = _NO_MERGE
            idx = starts[runs] + positions
            should_merge = _survives_dropout(salts[idx], candidate_ids[idx], dropout)
            runs, positions, idx = (
                runs[should_merge],
                positions[should_merge],
                idx[should_merge],
            )
            old_length, symbols[idx] = self._lengths[symbols[idx]], candidate_ids[idx]
            symbols[idx + old_length], queues[positions + old_length, runs] = (
                _ABSORBED,
                _NO_MERGE,
            )
            new_length = self._lengths[candidate_ids[idx]]
            has_next = positions + new_length < lengths[runs]
            has_previous = positions > 0
            next_idx = (idx + new_length)[has_next]
            prev_lengths[next_idx] = new_length[has_next]
            enqueue_merges(runs[has_next], idx[has_next], next_idx)
            enqueue_merges(
                runs[has_previous],
                (idx - prev_lengths[idx])[has_previous],
                idx[has_previous],
            )

    def _merge_long_run(
        self, run: np.ndarray, salts: np.ndarray, dropout: float
    ) -> None:
        """Merge a single run of any length in place, using a heap as the priority queue."""
        symbols, heap = run.tolist(), []
        prev_idx = list(range(-1, len(run)))
        next_idx = list(range(1, len(run) + 1))

        def enqueue_merge(left: int) -> None:
            if left >= 0 and next_idx[left] < len(run):
                piece_id = self._merges.get(
                    symbols[left] * self._size + symbols[next_idx[left]]
                )
                if piece_id is not None:
                    heapq.heappush(
                        heap,
                        (
                            int(self._ranks[piece_id]),
                            left,
                            next_idx[next_idx[left]],
                            piece_id,
                        ),
                    )

        for position in range(len(run)):
            enqueue_merge(position)
        while heap:
            _, left, end, piece_id = heapq.heappop(heap)
            right = next_idx[left]
            is_valid = (
                symbols[left] != _ABSORBED and right < end and next_idx[right] == end
            )
            if (
                is_valid
                and _survives_dropout(
                    salts[left : left + 1], np.array([piece_id]), dropout
                )[0]
            ):
                symbols[left], symbols[right], next_idx[left], prev_idx[end] = (
                    piece_id,
                    _ABSORBED,
                    end,
                    left,
                )
                enqueue_merge(prev_idx[left])
                enqueue_merge(left)
        run[:] = symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = (symbols != _ABSORBED).astype(np.int8)
        unknown_codepoints = codepoints[symbols == self._unknown]
        counts[symbols == self._unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codepoints, "right"
        )
        ids = np.repeat(symbols, counts)
        utf8_bytes = unknown_codepoints.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids.astype(ID_TYPE), offsets_of(counts)[offsets]


def _survives_dropout(
    salts: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    return mix(salts + piece_ids.astype(np.uint64)) >> np.uint64(32) >= round(
        dropout * 2**32
    )
