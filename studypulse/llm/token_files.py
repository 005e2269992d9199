"""Write a corpus as bit-packed token shards and read the shards back.

Executors write the shards, using unique file names per task attempt. Spark then commits a manifest
listing only the shards from successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import chain, count, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import to_binary_array, is_run_start
from studypulse.llm.corpus import read_table, stored, select_texts, with_running_sums
from studypulse.llm.encoding import Encoding
from studypulse.llm.shards import ShardReader, ShardWriter
from studypulse.llm.workers import Batches, map_partitions
from studypulse.session import shuffle_partitions
from studypulse.storage.folders import exists, qualify_path, resolve_output_path

SHARD_TOKENS = 1 << 27
_SHARD_DOCS = 1 << 20
_TOKENS_PER_READ = 1 << 20
_PARTS_PER_SECTION = 1024
_WRITTEN_SHARD_SCHEMA = (
    "part long, number long, file string, last_doc_id long, n_docs long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write all documents in ascending ``doc_id`` order to shards of up to roughly ``shard_tokens`` tokens.

    ``path`` must be accessible to PyArrow on every executor and must not already contain a manifest.
    As usual in Spark, a path without a scheme resolves against the default file system. The Parquet
    table ``manifest`` records each shard's ``file``, ``last_doc_id``, ``n_docs``, ``n_tokens`` and
    ``start`` (the total token count of all preceding shards).

    Each row is one document. Null ids sort first, and duplicate ids are ordered by a hash of the text.
    Null text is treated as empty. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    manifest_path = f"{path}/manifest"
    if exists(spark, manifest_path):
        raise FileExistsError(f"{path} already holds token files.")
    # Use the source partition id as a tiebreaker so that range partitioning can split duplicate rows.
    texts = select_texts(documents).withColumn("origin", F.spark_partition_id())
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        texts.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    bits = max(encoding.largest_id().bit_length(), 1)
    write_partition = partial(
        _write_shards, _resolve_arrow_uri(spark, path), encoding, bits, shard_tokens
    )
    shards = stored(
        map_partitions(sorted_df, write_partition, _WRITTEN_SHARD_SCHEMA), "shards"
    )
    totals = with_running_sums(
        shards,
        F.floor(F.col("part") / _PARTS_PER_SECTION),
        ["part", "number"],
        "n_tokens",
    )
    manifest = totals.selectExpr(
        "file",
        "last_doc_id",
        "n_docs",
        "n_tokens",
        "n_tokens_so_far - n_tokens AS start",
    )
    manifest.write.parquet(manifest_path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    manifest = spark.read.parquet(f"{path}/manifest").repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        manifest, partial(_read_shards, _resolve_arrow_uri(spark, path)), schema
    )


def _resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path as Spark would and convert it to a PyArrow-compatible URI."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path)), safe="%/:@")


def _write_shards(
    uri: str, encoding: Encoding, bits: int, shard_tokens: int, batches: Batches
) -> Batches:
    fs, base_path = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    batches = iter(batches)
    for shard_idx, first_batch in zip(count(), batches):
        name = f"shard-{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:12]}.tok"
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{name}") as stream:
            writer = ShardWriter(stream, bits)
            for batch in chain([first_batch], batches):
                writer.add_block(batch["doc_id"], *encoding.encode(batch["text"]))
                if writer.n_tokens >= shard_tokens or writer.n_docs >= _SHARD_DOCS:
                    break
            writer.finish()
        metadata = {
            "part": [partition_id],
            "number": [shard_idx],
            "file": [name],
            "last_doc_id": batch["doc_id"][-1:],
        }
        yield pa.record_batch(
            metadata | {"n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
        )


def _read_shards(uri: str, manifest: Batches) -> Batches:
    fs, base_path = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
            reader = ShardReader(file)
            chunk_starts = np.flatnonzero(
                is_run_start(reader.doc_starts[:-1] // _TOKENS_PER_READ)
            )
            for start, end in pairwise([*chunk_starts, len(reader.doc_ids)]):
                offsets = reader.doc_starts[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    path = resolve_output_path(spark, output_dir, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, Encoding.standard(tokenizer_dir)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
