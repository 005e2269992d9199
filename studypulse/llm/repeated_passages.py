"""Substring deduplication: remove every passage of a given word count that occurs more than once in the corpus.

Each sliding window of words gets two Rabin-Karp hashes. One assigns it to a bucket of about a million
windows, and the other is counted within that bucket, so the false positive rate per window is about
1e-13 regardless of corpus size. Windows are deduplicated per batch before the shuffle, which avoids
bucket skew even if a third of the documents share a passage. Repeated windows are then regrouped by
document and merged into maximal intervals. Each task merges its spans before shuffling them, so all
duplicates of a row within a batch produce a single record.

Windows are shuffled as binary payloads of packed records (the ``parcel`` column), one per batch and
bucket, at about ten bytes per window. With very many buckets the payloads shrink, at worst to one row
per window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import (
    to_binary_array,
    enumerate_runs,
    mix,
    offsets_of,
    is_run_start,
)
from studypulse.llm.corpus import (
    WHITESPACE_CHARS,
    wrap_documents,
    wrapped_doc_id,
    wrapped_text,
    read_table,
    stored,
    select_texts,
    unwrap_documents,
)
from studypulse.llm.words import Words
from studypulse.llm.workers import map_batches, map_groups
from studypulse.operators.bounded import collect_aggregates
from studypulse.session import shuffle_partitions

WINDOW_WORDS = 35

_BUCKET_TEXT_BYTES = 4 << 20
# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95
_WINDOW_DTYPE = np.dtype([("address", "<i8"), ("start", "<i4"), ("hash", "<u8")])
_REPEAT_SPAN_DTYPE = np.dtype(
    [("address", "<i8"), ("start", "<i4"), ("n_words", "<i4")]
)
_INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"


def compute_repeat_removals(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed``, the ``removed`` word intervals and the remaining ``text`` per row.

    A word is removed if it lies in a sequence of ``window`` words that also occurs elsewhere in the
    input, including the same document. All occurrences are removed. Whitespace following a removed
    passage is dropped too; at the end of a text, so is the preceding whitespace.

    Each row is a separate document, even if its id is null or duplicated, so duplicate rows count as
    repeats of each other. Null text is treated as empty. Other columns are ignored, and empty input
    produces empty output.
    """
    return _with_repeat_removals(documents, window).select(
        wrapped_doc_id().alias("doc_id"),
        "cut.n_words",
        "cut.n_removed",
        "removed",
        F.coalesce("cut.text", wrapped_text()).alias("text"),
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return all columns with the text from ``compute_repeat_removals``, dropping documents that lose every word.

    ``n_chars``, if present, is recomputed for shortened texts. Other texts, including nulls, are unchanged.
    """
    # Filtering on the UDF result would make Spark evaluate the UDF twice.
    retained_texts = F.filter(
        F.array("cut.text"), lambda text: text.isNull() | (text != "")
    )
    return unwrap_documents(
        _with_repeat_removals(documents, window).select(
            "document", F.explode(retained_texts).alias("left")
        ),
        F.col("left"),
    )


def _with_repeat_removals(documents: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    stats = collect_aggregates(
        select_texts(documents),
        rows=F.count("*"),
        ids=F.count_distinct("doc_id"),
        bytes=F.sum(F.octet_length("text")),
    )
    # Ids compress better than hashes, but only work as the join key if they are unique and non-null.
    join_key = (
        wrapped_doc_id()
        if stats["ids"] == stats["rows"]
        else F.xxhash64(wrapped_doc_id(), wrapped_text())
    )
    keyed = wrap_documents(documents).withColumn("address", join_key)
    intervals = _find_repeated_intervals(
        keyed.select("address", wrapped_text().alias("text")),
        window,
        stats["bytes"] or 1,
    )
    removed = F.coalesce("removed", F.array().cast(_INTERVALS_SCHEMA))
    with_intervals = keyed.join(
        stored(intervals, "intervals"), "address", "left"
    ).withColumn("removed", removed)
    remove_intervals_udf = F.arrow_udf(
        _remove_intervals, "n_words long, n_removed long, text string"
    )
    return with_intervals.withColumn(
        "cut", remove_intervals_udf(wrapped_text(), "removed")
    )


def _find_repeated_intervals(texts: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Find the intervals of repeated words for each ``address``.

    Buckets are equally sized, so they are assigned to partitions round-robin. Hash partitioning would
    need many more buckets to balance the load.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * math.ceil(n_bytes / _BUCKET_TEXT_BYTES / n_partitions)

    def map_buckets(
        payloads: DataFrame, func: Callable[[pa.Table], dict], schema: str
    ) -> DataFrame:
        return map_groups(
            payloads.repartitionById(n_partitions, "bucket"), ["bucket"], func, schema
        )

    window_hashes = map_batches(
        texts,
        partial(_emit_window_hashes, window, n_buckets),
        "bucket int, settled boolean, parcel binary",
    )
    repeat_spans = map_buckets(
        window_hashes,
        partial(_count_windows, window, n_buckets),
        "bucket int, parcel binary",
    )
    return map_buckets(
        repeat_spans, _list_intervals, f"address long, removed {_INTERVALS_SCHEMA}"
    )


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of every ``window`` consecutive values along the last axis."""
    n_values = values.shape[-1]
    prefix_sums = np.zeros((*values.shape[:-1], n_values + 1), np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(n_values, _HASH_BASE, np.uint64)),
        axis=-1,
        out=prefix_sums[..., 1:],
    )
    window_sums = prefix_sums[..., window:] - prefix_sums[..., :-window]
    return window_sums * np.cumprod(
        np.full(window_sums.shape[-1], pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )


def _emit_window_hashes(window: int, n_buckets: int, batch: pa.RecordBatch) -> dict:
    """Emit each distinct window once for counting, plus the spans repeated within the batch, flagged ``settled``."""
    words = Words.of(batch["text"])
    text_indices, starts = enumerate_runs(np.maximum(words.counts - window + 1, 0))
    fingerprints, bucket_keys = rolling_hashes(words.hashes(), window).take(
        words.offsets[text_indices] + starts, axis=1
    )
    windows = np.rec.fromarrays(
        [batch["address"].to_numpy()[text_indices], starts, fingerprints],
        dtype=_WINDOW_DTYPE,
    )
    is_first, is_duplicate = _flag_first_and_duplicate_hashes(fingerprints)
    distinct_windows = _serialise_by_bucket(
        windows[is_first], bucket_keys[is_first], n_buckets
    )
    local_repeats = _serialise_repeat_spans(windows[is_duplicate], window, n_buckets)
    return {
        "bucket": np.concatenate([distinct_windows["bucket"], local_repeats["bucket"]]),
        "settled": np.repeat(
            [False, True],
            [len(distinct_windows["bucket"]), len(local_repeats["bucket"])],
        ),
        "parcel": pa.concat_arrays(
            [distinct_windows["parcel"], local_repeats["parcel"]]
        ),
    }


def _count_windows(window: int, n_buckets: int, bucket: pa.Table) -> dict:
    is_local_repeat = bucket["settled"].to_numpy()
    windows = _deserialise_records(
        bucket["parcel"].filter(~is_local_repeat), _WINDOW_DTYPE
    )
    new_repeats = _serialise_repeat_spans(
        windows[_flag_first_and_duplicate_hashes(windows["hash"])[1]], window, n_buckets
    )
    all_repeats = pa.concat_tables(
        [
            pa.table(new_repeats),
            bucket.select(list(new_repeats)).filter(is_local_repeat),
        ]
    )
    return {name: all_repeats[name] for name in new_repeats}


def _list_intervals(bucket: pa.Table) -> dict:
    spans = _merged(_deserialise_records(bucket["parcel"], _REPEAT_SPAN_DTYPE))
    starts = np.ascontiguousarray(spans["start"])
    intervals = pa.StructArray.from_arrays(
        [starts, starts + spans["n_words"]], ["start", "end"]
    )
    doc_starts = np.flatnonzero(is_run_start(spans["address"]))
    removed = pa.ListArray.from_arrays(np.append(doc_starts, len(intervals)), intervals)
    return {"address": spans["address"][doc_starts], "removed": removed}


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sort the spans and merge overlapping or adjacent ones within each document."""
    spans = spans[np.lexsort((spans["start"], spans["address"]))]
    # Offset each document past the end of the previous one, so a single running maximum covers all documents.
    starts = (np.cumsum(is_run_start(spans["address"])) << 32) + spans["start"]
    max_ends = np.maximum.accumulate(starts + spans["n_words"])
    is_interval_start = starts > np.append(0, max_ends)[:-1]
    merged = spans[is_interval_start]
    merged["n_words"] = (
        max_ends[np.roll(is_interval_start, -1)] - starts[is_interval_start]
    )
    return merged


def _flag_first_and_duplicate_hashes(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct hash, and all occurrences of duplicated hashes."""
    hashes = np.ascontiguousarray(hashes)
    order = np.argsort(hashes)
    is_group_start = is_run_start(hashes[order])
    is_first = np.ones(len(hashes), bool)
    is_duplicate = np.zeros(len(hashes), bool)
    is_first[order[~is_group_start]] = False
    is_duplicate[order[~(is_group_start & np.roll(is_group_start, -1))]] = True
    return is_first, is_duplicate


def _serialise_repeat_spans(windows: np.ndarray, window: int, n_buckets: int) -> dict:
    n_words = np.full(len(windows), window)
    spans = _merged(
        np.rec.fromarrays(
            [windows["address"], windows["start"], n_words], dtype=_REPEAT_SPAN_DTYPE
        )
    )
    return _serialise_by_bucket(spans, spans["address"].astype(np.uint64), n_buckets)


def _serialise_by_bucket(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> dict:
    """Bucket records by key and serialise one payload per bucket, byte-transposed for better compression."""
    buckets = (mix(keys) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    record_bytes = (
        np.frombuffer(records, np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    payloads = [
        record_bytes[start:end].T.tobytes()
        for start, end in pairwise([*bucket_starts, len(record_bytes)])
    ]
    return {
        "bucket": buckets[order[bucket_starts]].astype(np.int32),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _deserialise_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads.to_numpy()
    ]
    return np.frombuffer(b"".join(planes.T.tobytes() for planes in byte_planes), dtype)


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return the total and removed word counts and the remaining text, which is null if nothing was removed."""
    words = Words.of(texts)
    n_intervals = pc.list_value_length(removed).to_numpy()
    text_indices = enumerate_runs(n_intervals)[0]
    intervals = pc.list_flatten(removed)
    starts, ends = (
        words.offsets[text_indices] + pc.struct_field(intervals, name).to_numpy()
        for name in ("start", "end")
    )
    is_suffix = ends == words.offsets[text_indices + 1]
    prev_ends = np.where(
        starts > words.offsets[text_indices],
        words.ends[starts - 1],
        words.text_offsets[text_indices],
    )
    byte_starts = np.where(is_suffix, prev_ends, words.starts[starts])
    byte_ends = np.where(
        is_suffix,
        words.text_offsets[text_indices + 1],
        words.starts.take(ends, mode="clip"),
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    interval_offsets = offsets_of(n_intervals)
    remaining = to_binary_array(
        words.data[keep_mask],
        words.text_offsets - offsets_of(byte_ends - byte_starts)[interval_offsets],
    ).cast(pa.string())
    columns = [
        words.counts,
        np.diff(offsets_of(ends - starts)[interval_offsets]),
        pc.if_else(n_intervals > 0, remaining, None),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])


def _collapse_whitespace(text: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]++|(?<!\x20))", " "
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in repeated 35-word passages and a digest of the remaining words."""
    digest = F.sha2(_collapse_whitespace(F.col("text")), 256).alias("kept_sha256")
    return compute_repeat_removals(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )
