"""Test that packing preserves all tokens, respects capacity and is about as dense as single-node best-fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from studypulse.llm import packing
from studypulse.llm.encoding import Encoding
from studypulse.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    best_fit_packing,
    pack_documents,
)
from tests.compare import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_prose,
    read_table_rows,
)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    bin_fills = []
    for size in sorted(sizes, reverse=True):
        candidates = [fill for fill in bin_fills if fill + size <= capacity]
        if candidates:
            bin_fills.remove(max(candidates))
        bin_fills.append(max(candidates, default=0) + size)
    return sorted(bin_fills)


def get_contiguous_bin_fills(chunks: list[dict], capacity: int) -> list[int]:
    bin_fills = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == bin_fills[chunk["sequence_id"]]
        bin_fills[chunk["sequence_id"]] += chunk["length"]
    assert max(bin_fills.values()) <= capacity
    return sorted(bin_fills.values())


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_best_fit_matches_reference(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    _, offsets, bin_fills = pack_best_fit_decreasing(np.array(sizes), capacity)
    assert sorted(bin_fills[offsets == 0]) == reference_best_fit(sizes, capacity)


def test_chunks_and_packs_sample_documents(spark, sample_dir, plain_ids):
    chunks = to_records(best_fit_packing(spark, sample_dir))
    expected = []
    for document in read_table_rows(sample_dir, "documents"):
        token_ids = np.array([*plain_ids(document["text"]), 2], "<u4")
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected.append(
                (
                    document["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    assert len(get_contiguous_bin_fills(chunks, 1024)) <= len(
        reference_best_fit([row[3] for row in expected], 1024)
    )


@pytest.mark.parametrize("group_sequences", [4, 1000])
def test_underfull_bins_merge_across_partitions(
    spark, configure, monkeypatch, group_sequences
):
    configure("spark.sql.shuffle.partitions", "70")
    monkeypatch.setattr(packing, "_GROUP_SEQUENCES", group_sequences)
    repartitioned = documents(
        spark, [(doc_id, "one two three") for doc_id in range(32)]
    ).repartition(32, "doc_id")
    bin_fills = get_contiguous_bin_fills(
        to_records(pack_documents(repartitioned, Encoding.standard(), capacity=32)), 32
    )
    assert sum(bin_fills) == 128 and bin_fills[0] + bin_fills[1] > 32


def test_edge_case_rows_round_trip_through_packing(spark, plain_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 3000), " a" * 15, " a" * 16]),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
    ]
    packed = pack_documents(
        documents(spark, rows, ["ids", "bin", "length"]),
        Encoding.standard(),
        capacity=16,
    )
    chunks = sorted(
        to_records(packed), key=lambda chunk: (chunk["piece"], chunk["ids"])
    )
    get_contiguous_bin_fills(chunks, 16)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in chunks:
        actual[chunk["doc_id"]] += unpack_token_ids(chunk["ids"])
    for doc_id, text in sorted(
        rows, key=lambda row: np.array(plain_ids(row[1]), "<u4").tobytes()
    ):
        expected[doc_id] += [*plain_ids(text), 2]
    assert actual == expected

    sequences = {
        row["sequence_id"]: row for row in to_records(assemble_sequences(packed))
    }
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        assert unpack_token_ids(sequence["ids"])[chunk["offset"] :][
            : chunk["length"]
        ] == unpack_token_ids(chunk["ids"])
        assert chunk["doc_id"] in sequence["doc_ids"] and sum(
            sequence["lengths"]
        ) == len(unpack_token_ids(sequence["ids"]))


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), Encoding.standard()).collect() == []
    assert (
        pack_documents(
            documents(spark, [(1, "")]), Encoding.standard(end_id=None)
        ).collect()
        == []
    )
