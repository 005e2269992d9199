"""Read and write shards of token ids, bit-packed at the minimum width that fits the vocabulary.

All numbers are little-endian. A shard contains, in order:

* blocks of whole documents: token ids, least significant bit first, zero-padded to a multiple of eight ids;
* four tables of 64-bit integers: document ids, document token offsets, block token offsets and block
  byte offsets. Each offset table ends with the total;
* a footer: the document count, the count of leading documents with a null id, the block count, the bits
  per token id, and the magic bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from studypulse.llm.arrays import offsets_of
from studypulse.llm.encoding import ID_TYPE

_MAGIC_BYTES = b"TOKBITS1"
_FOOTER = struct.Struct("<4q8s")
# Eight ids of b bits fill exactly b bytes, so the k-th id of every group can be accessed with a fixed stride.
_GROUP_SIZE = 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids at a fixed width of 1 to 32 bits."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits.")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    group_bytes = np.zeros((len(groups), bits + 8), np.uint8)
    for lane, (words, shift) in enumerate(_lanes(group_bytes, bits)):
        words |= groups[:, lane].astype(np.uint64) << shift
    return group_bytes[:, :bits].tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of token ids, including any padding."""
    group_bytes = np.pad(
        np.frombuffer(packed, np.uint8).reshape(-1, bits), ((0, 0), (0, 8))
    )
    groups = np.empty((len(group_bytes), _GROUP_SIZE), ID_TYPE)
    for lane, (words, shift) in enumerate(_lanes(group_bytes, bits)):
        groups[:, lane] = (words >> shift) & np.uint64((1 << bits) - 1)
    return groups.ravel()


def _lanes(
    group_bytes: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """For each position in a group, yield a view of the 64-bit word containing it in every group, and its bit offset."""
    for lane in range(_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        yield group_bytes[:, byte_offset : byte_offset + 8].view("<u8")[
            :, 0
        ], np.uint64(shift)


class ShardWriter:
    """Writes one shard to a stream. Documents must be sorted by ascending id, nulls first."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._doc_ids: list[pa.Array] = []
        self._doc_tokens: list[np.ndarray] = []
        self._block_tokens: list[int] = []
        self._block_bytes: list[int] = []
        self.n_docs = self.n_tokens = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block of documents, with ``offsets`` giving their boundaries in ``token_ids``."""
        self._block_bytes.append(self._stream.write(pack_bits(token_ids, self._bits)))
        self._block_tokens.append(len(token_ids))
        # Copy the column, since a reference would keep its whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_tokens.append(np.diff(offsets))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the tables and the footer. At least one block must have been added."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        sizes = (
            np.concatenate(self._doc_tokens),
            np.array(self._block_tokens),
            np.array(self._block_bytes),
        )
        tables = np.concatenate(
            [doc_ids.fill_null(0).to_numpy(), *map(offsets_of, sizes)]
        )
        self._stream.write(tables.astype("<i8").tobytes())
        self._stream.write(
            _FOOTER.pack(
                self.n_docs,
                doc_ids.null_count,
                len(self._block_bytes),
                self._bits,
                _MAGIC_BYTES,
            )
        )


class ShardReader:
    """Random-access shard reader that needs no Spark session, e.g. ``ShardReader(pyarrow.memory_map(path))``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC_BYTES):
            raise ValueError("This is not a complete token shard.")
        n_docs, self._n_unnamed, n_blocks, self.bits, _ = _FOOTER.unpack(footer)
        table_ends = np.cumsum([n_docs, n_docs + 1, n_blocks + 1, n_blocks + 1])
        tables = np.frombuffer(
            file.read_at(8 * table_ends[-1], footer_offset - 8 * table_ends[-1]), "<i8"
        )
        doc_ids, self.doc_starts, self._block_starts, self._block_offsets = np.split(
            tables, table_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < self._n_unnamed)
        self._file = file

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the groups of eight that contain them."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(
                f"The shard has {self._block_starts[-1]} ids; asked for {start} to {stop}."
            )
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            group, offset_in_group = divmod(
                start - self._block_starts[block], _GROUP_SIZE
            )
            n_groups = -(-(offset_in_group + count) // _GROUP_SIZE)
            packed = self._file.read_at(
                n_groups * self.bits, self._block_offsets[block] + group * self.bits
            )
            chunks.append(
                unpack_bits(packed, self.bits)[
                    offset_in_group : offset_in_group + count
                ]
            )
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        row = self._n_unnamed + np.searchsorted(
            self.doc_ids[self._n_unnamed :].to_numpy(), doc_id
        )
        if row == len(self.doc_ids) or self.doc_ids[row].as_py() != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.doc_starts[row], self.doc_starts[row + 1])
