"""Tests that token shards round-trip exactly, for both full reads and arbitrary slices."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from studypulse.llm.encoding import Encoding
from studypulse.llm.shards import ShardReader, ShardWriter, pack_bits, unpack_bits
from studypulse.llm.token_files import read_token_files, token_files, write_token_files
from tests.compare import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_prose,
    read_table_rows,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_bit_packed_contiguously(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    ).astype("<u4")
    packed = pack_bits(ids, bits)
    assert packed == sum(
        int(id_) << (pos * bits) for pos, id_ in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_random_access_across_blocks():
    ids = np.random.default_rng(0).integers(0, 1 << 13, 40).astype("<u4")
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 13)
    writer.add_block(pa.array([None, -5]), ids[:11], np.array([0, 4, 11]))
    writer.add_block(pa.array([7]), ids[:0], np.array([0, 0]))
    writer.add_block(pa.array([8, 20]), ids[11:], np.array([0, 16, 29]))
    writer.finish()
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    for start in range(41):
        assert all(
            shard.tokens(start, stop).tolist() == ids[start:stop].tolist()
            for stop in range(start, 41)
        )
    assert [shard.document(doc_id).tolist() for doc_id in (-5, 7, 20)] == [
        ids[4:11].tolist(),
        [],
        ids[27:].tolist(),
    ]
    with pytest.raises(KeyError):
        shard.document(0)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_token_files_round_trip_on_sample(spark, sample_dir, plain_ids, tmp_path):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(
            map(tuple, token_files(spark, sample_dir, f"file://{tmp_path}").collect())
        )
        == expected
    )
    assert (
        2 * start
        < sum(path.stat().st_size for path in tmp_path.glob("tokens/*.tok"))
        < 2.05 * start
    )


def test_edge_case_rows_round_trip_across_shards(spark, configure, plain_ids, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 9000)]),
        *[(99, "twice")] * 2,
    ]
    df = documents(spark, rows[::-1], ["start", "file"])
    write_token_files(df, str(tmp_path), Encoding.standard(), shard_tokens=9)
    (tmp_path / "shard-000000-0000-lost.tok").write_bytes(
        b"left by an attempt that failed"
    )
    actual = sorted(
        to_records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    start = 0
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert (row["doc_id"], row["start"], unpack_token_ids(row["ids"])) == (
            doc_id,
            start,
            [*plain_ids(text), 2],
        )
        start += row["n_tokens"]
    assert len(list(tmp_path.glob("*.tok"))) > 5
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), Encoding.standard())


def test_heavily_duplicated_row_is_distributed_across_write_tasks(
    spark, configure, plain_ids, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = str(tmp_path / "100% copies")
    n_tokens = len(plain_ids("the same")) + 1
    write_token_files(
        documents(spark, [(1, "the same")] * 900), output_dir, Encoding.standard()
    )
    starts = sorted(
        row["start"] for row in read_token_files(spark, output_dir).collect()
    )
    assert starts == list(range(0, 900 * n_tokens, n_tokens))
    assert (
        max(
            row["n_docs"]
            for row in spark.read.parquet(f"{output_dir}/manifest").collect()
        )
        < 400
    )


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), Encoding.standard())
    assert read_token_files(spark, str(tmp_path)).collect() == []
