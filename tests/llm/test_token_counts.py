"""Tests that histogram statistics match those computed directly from per-document token counts."""

from __future__ import annotations

from collections import Counter

from studypulse.llm.encoding import Encoding
from studypulse.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    token_counts,
    compute_truncated_totals,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
)


def reference_histogram(lengths: list[int]) -> list[dict]:
    return [
        {
            "n_tokens": limit,
            "n_docs": count,
            "docs_at_least": sum(length >= limit for length in lengths),
            "tokens_at_least": sum(length for length in lengths if length >= limit),
            "truncated_tokens": sum(min(length, limit) for length in lengths),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
        }
        for limit, count in Counter(lengths).items()
    ]


def test_token_counts_match_reference_on_sample(spark, sample_dir, plain_ids):
    lengths = sorted(
        len(plain_ids(row["text"])) for row in read_table_rows(sample_dir, "documents")
    )
    histogram_df = token_counts(spark, sample_dir)
    assert_same_rows(histogram_df.drop("quantiles"), reference_histogram(lengths))
    assert (
        histogram_df.filter("array_contains(quantiles, 0.5d)").first()["n_tokens"]
        == lengths[(len(lengths) - 1) // 2]
    )


def test_histogram_and_truncated_totals_handle_edge_cases(spark, plain_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 9000)]),
        (None, "one"),
        (4, "one"),
    ]
    lengths = [len(plain_ids(text)) for _, text in rows]
    histogram_df = build_length_histogram(
        documents(spark, rows, ["n_tokens"]), Encoding.standard(end_id=None)
    )
    assert_same_rows(histogram_df, reference_histogram(lengths))
    limits = [0, 1, 2, 13, 4096, max(lengths), 10**10]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert (
        sorted(map(tuple, compute_truncated_totals(histogram_df, limits).collect()))
        == expected
    )


def test_quantiles_are_exact_at_boundaries(spark):
    histogram_df = build_length_histogram(
        documents(spark, [(n, " a" * n) for n in range(100)]), Encoding.standard()
    )
    actual = dict(
        compute_length_quantiles(histogram_df, [0, 0.07, 0.071, 0.5, 1]).collect()
    )
    assert actual == {0: 1, 0.07: 7, 0.071: 8, 0.5: 50, 1: 100}


def test_empty_input(spark):
    assert (
        build_length_histogram(documents(spark, []), Encoding.standard()).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, plain_ids):
    corrupted_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF62') AS text"
    )  # Synthetic invalid UTF-8
    histogram_df = build_length_histogram(corrupted_df, Encoding.standard(end_id=None))
    assert histogram_df.first()["n_tokens"] == len(plain_ids("a\ufffdb"))
