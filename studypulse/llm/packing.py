"""Pack documents into training sequences using hierarchical best-fit bin packing.

Each partition is encoded and packed in the same task, so token ids of nearly full sequences are never shuffled.
Underfull sequences are then treated as items and repacked in progressively fewer groups.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import to_binary_array, enumerate_runs, offsets_of
from studypulse.llm.corpus import read_table, stored, select_texts
from studypulse.llm.encoding import Encoding
from studypulse.llm.workers import Batches, map_groups, map_partitions
from studypulse.operators.bounded import collect_aggregates
from studypulse.session import shuffle_partitions

SEQUENCE_TOKENS = 1024

# Bytes of pieces a task buffers before packing, and the approximate number of sequences per merge group.
_WINDOW_BYTES = 32 << 20
_GROUP_SEQUENCES = 200_000
_FAN_IN = 8
_BINS_PER_PARTITION = 1 << 36


def pack_best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits in. Equal-sized items keep their input order.

    Returns, for each item, its bin id (the index of the bin's first item), its offset and the bin's used capacity.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units of free space
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Pack documents and return one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Only documents longer than ``capacity`` tokens are split; the first piece holds the remainder and the
    others are full. ``start`` is the piece's token offset in the document, and ``offset`` in the sequence.
    A sequence is final once its fill ratio reaches ``fill_threshold``.

    Every row is a document, even if its id is null or duplicated. Null or empty text produces only the end
    token, if the encoding has one. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    schema = "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, fill long"
    pieces = stored(
        map_partitions(
            select_texts(documents), partial(_pack_locally, encoding, capacity), schema
        ),
        "pieces",
    )
    target_fill = math.ceil(fill_threshold * capacity)
    underfull = pieces.filter(F.col("fill") < target_fill)
    bin_mapping = _merge_bins(
        underfull.filter("offset = 0").select("bin", "fill"), capacity, target_fill
    )
    finalised = pieces.filter(F.col("fill") >= target_fill)
    return finalised.unionByName(
        underfull.join(bin_mapping, "bin", "left"), allowMissingColumns=True
    ).select(
        *["doc_id", "piece", "start", "length", "ids"],
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoding: Encoding, capacity: int
) -> pa.Table:
    ids, offsets = encoding.encode(batch["text"])
    n_tokens = np.diff(offsets)
    doc_idx, piece_idx = enumerate_runs(-(-n_tokens // capacity))
    lengths = np.where(piece_idx == 0, (n_tokens[doc_idx] - 1) % capacity + 1, capacity)
    bounds = offsets_of(lengths)
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_idx],
            "length": lengths,
            "ids": to_binary_array(ids, bounds),
        }
    )


def _iter_packing_windows(
    batches: Batches, encoding: Encoding, capacity: int
) -> Iterator[pa.Table]:
    """Yield windows of pieces to pack together. Full pieces already fill a sequence, so they are not buffered."""
    buffer, n_bytes = [], 0
    for batch in batches:
        pieces = _split_into_pieces(batch, encoding, capacity)
        is_full = pieces["length"].to_numpy() == capacity
        yield pieces.filter(is_full)
        buffer.append(pieces.filter(~is_full))
        n_bytes += buffer[-1].nbytes
        if n_bytes >= _WINDOW_BYTES:
            yield pa.concat_tables(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _pack_locally(encoding: Encoding, capacity: int, batches: Batches) -> Batches:
    base_bin_id = TaskContext.get().partitionId() * _BINS_PER_PARTITION
    for pieces in _iter_packing_windows(batches, encoding, capacity):
        bin_ids, offsets, fills = pack_best_fit_decreasing(
            pieces["length"].to_numpy(), capacity
        )
        for name, values in (
            ("bin", base_bin_id + bin_ids),
            ("offset", offsets),
            ("fill", fills),
        ):
            pieces = pieces.append_column(name, pa.array(values))
        yield from pieces.to_batches()
        base_bin_id += len(pieces)


def _merge_bins(bins: DataFrame, capacity: int, target_fill: int) -> DataFrame:
    """Merge underfull bins and return the new ``sequence_id`` and offset ``shift`` for each reassigned ``bin``.

    Groups grow by the fan-in factor each round, capped at what a single task can hold. Merging stops
    at the root of the merge tree, or when no more bins can be combined.
    """
    schema = "bin long, sequence_id long, shift long, fill long"
    pending = stored(
        bins.selectExpr("bin", "bin AS sequence_id", "0L AS shift", "fill"), "bins"
    )
    finalised = []
    n_groups = max(shuffle_partitions(bins.sparkSession), 2)
    prev_count = None
    while n_groups > 1:
        stats = collect_aggregates(
            pending.filter("shift = 0"), count=F.count("*"), smallest=F.min("fill")
        )
        next_n_groups = max(
            math.ceil(n_groups / _FAN_IN), math.ceil(stats["count"] / _GROUP_SEQUENCES)
        )
        is_stalled = stats["count"] == prev_count and next_n_groups == n_groups
        if stats["count"] < 2 or 2 * stats["smallest"] > capacity or is_stalled:
            break
        n_groups = next_n_groups
        prev_count = stats["count"]
        can_merge = F.col("fill") + stats["smallest"] <= capacity
        group = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(finalised))), F.lit(n_groups)
        )
        grouped = pending.filter(can_merge).withColumn("group", group)
        merged = stored(
            map_groups(grouped, ["group"], partial(_merge_group, capacity), schema),
            "bins",
        )
        finalised += [
            pending.filter(~can_merge),
            merged.filter(F.col("fill") >= target_fill),
        ]
        pending = merged.filter(F.col("fill") < target_fill)
    bin_mapping = reduce(DataFrame.unionByName, finalised, pending).filter(
        "bin <> sequence_id"
    )
    return stored(bin_mapping.drop("fill"), "moves")


def _merge_group(capacity: int, bins: pa.Table) -> dict:
    seq_ids, first_row, seq_idx = np.unique(
        bins["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    bin_ids, offsets, fills = pack_best_fit_decreasing(
        bins["fill"].to_numpy()[first_row], capacity
    )
    shifts = bins["shift"].to_numpy() + offsets[seq_idx]
    return {
        "bin": bins["bin"],
        "sequence_id": seq_ids[bin_ids[seq_idx]],
        "shift": shifts,
        "fill": fills[seq_idx],
    }


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to the output of ``pack_documents`` so readers can verify each piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), Encoding.standard(tokenizer_dir)
    )
    return with_checksums(pieces).drop("ids")
