"""Tests for repeated passage removal against a reference that counts each window as a tuple of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from studypulse.llm import repeated_passages
from studypulse.llm.definitions import SUBSTRING_DEDUP_SQL
from studypulse.llm.repeated_passages import (
    compute_repeat_removals,
    remove_repeats,
    rolling_hashes,
    substring_dedup,
)
from tests.compare import assert_same_rows, to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    run_sql,
    split_words,
)


def reference_cuts(rows: list[tuple], window: int) -> Counter:
    doc_words = [split_words(text) for _, text in rows]
    windows = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    result = Counter()
    for (doc_id, _), words, passages in zip(rows, doc_words, windows, strict=True):
        removed = {
            start + offset
            for start, passage in enumerate(passages)
            if counts[passage] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        boundaries = tuple(
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        )
        result[doc_id, len(words), len(removed), remaining_words, boundaries] += 1
    return result


def test_rolling_hash_is_position_independent():
    hashes = rolling_hashes(np.array([7, 8, 9, 7, 8, 9, 8, 7], np.uint64), 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


@pytest.mark.parametrize(("window", "batch_rows"), [(1, 100), (9, 2), (35, 7)])
def test_removals_match_reference(spark, configure, window, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(window)
    shared_words = split_words(generate_prose(0, 60))
    long_text = generate_prose(1, 20_000)
    overlapping_texts = [
        f"{generate_prose(n, n % 50)} {' '.join(shared_words[: 30 + n % 20])}\n{generate_prose(-n - 99, n % 3)}"
        for n in range(2, 60)
    ]
    small_vocab_texts = [" ".join(rng.choices("ab", k=25)) for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *small_vocab_texts,
        "la " * 35,
        "lo " * 36,
        long_text,
        make_near_duplicate(long_text, 1, 300),
        long_text.upper(),
    ]
    rows = list(enumerate(texts))
    if window == 9:
        rows += [
            (None, overlapping_texts[0]),
            (None, generate_prose(500, 30)),
            (20, generate_prose(501, 30)),
            *[(1000, generate_prose(502, 30))] * 2,
        ]
    actual = Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
            boundaries,
        )
        for row in to_records(
            compute_repeat_removals(
                documents(spark, rows, ["address", "removed", "cut"]), window
            )
        )
        for boundaries in [
            tuple(
                boundary
                for interval in row["removed"]
                for boundary in interval.values()
            )
        ]
    )
    assert actual == reference_cuts(rows, window)


def test_heavily_duplicated_row_does_not_skew_buckets(spark, monkeypatch):
    rows = [(1, generate_prose(1, 200))] * 2000 + [(2, generate_prose(2, 200))]
    max_bucket_sizes = []
    map_groups = repeated_passages.map_groups

    def map_groups_spy(df, keys, *args):
        sizes_df = (
            df.selectExpr("bucket", "length(parcel) AS n_bytes")
            .groupBy("bucket")
            .sum("n_bytes")
        )
        max_bucket_sizes.append(max(row[1] for row in sizes_df.collect()))
        return map_groups(df, keys, *args)

    monkeypatch.setattr(repeated_passages, "map_groups", map_groups_spy)
    actual_df = compute_repeat_removals(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert Counter(map(tuple, actual_df.collect())) == {(1, 200): 2000, (2, 0): 1}
    assert max(max_bucket_sizes) < 10_000


def test_substring_dedup_matches_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        substring_dedup(spark, sample_dir), run_sql(sample_dir, SUBSTRING_DEDUP_SQL)
    )


def test_remove_repeats_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " p\tq\na b  c r\n"),
        (2, "s\n\na b c\n"),
        (3, " a b c "),
        (4, " t  u "),
        (5, None),
        (6, ""),
    ]
    df = documents(spark, rows, ["left", "document"]).selectExpr("*", "-1L AS n_chars")
    cleaned_df = remove_repeats(df, window=3)
    assert cleaned_df.dtypes == df.dtypes
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in to_records(cleaned_df)
    }
    assert actual == {
        1: (" p\tq\nr\n", 7),
        2: ("s", 1),
        4: (" t  u ", -1),
        5: (None, -1),
        6: ("", -1),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert [
        tuple(row) for row in compute_repeat_removals(documents(spark, rows)).collect()
    ] == [(1, 0, 0, [], "")] * len(rows)
