"""Compute exact token statistics from a histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths. Once documents are counted by
length, all statistics come from suffix sums over that small table, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.corpus import read_table, stored, select_texts, with_running_sums
from studypulse.llm.encoding import Encoding
from studypulse.llm.workers import map_batches

REPORTED_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
_LENGTHS_PER_SECTION = 4096


def build_length_histogram(documents: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are suffix sums: the number of documents at least this long
    and their total tokens. ``truncated_tokens`` is the corpus token count after truncating documents to
    a context limit of ``n_tokens``. ``total_docs`` and ``total_tokens`` are the same in every row.

    Every row is counted, even if its id is null or duplicated. Null text is treated as empty. Other
    columns are ignored, and empty input produces empty output.
    """

    def count_tokens(batch: pa.RecordBatch) -> dict:
        return {"n_tokens": np.diff(encoding.encode(batch["text"])[1])}

    lengths = map_batches(
        select_texts(documents).select("text"), count_tokens, "n_tokens long"
    )
    counts = lengths.groupBy("n_tokens").agg(
        F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
    )
    partition_key = -F.floor(F.col("n_tokens") / _LENGTHS_PER_SECTION)
    return with_running_sums(
        stored(counts, "lengths"), partition_key, [F.desc("n_tokens")], "docs", "tokens"
    ).selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "tokens_in_all - tokens_so_far + n_tokens * docs_so_far AS truncated_tokens",
        "docs_in_all AS total_docs",
        "tokens_in_all AS total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float] = REPORTED_QUANTILES
) -> DataFrame:
    """For each ``quantile`` q, return the smallest ``n_tokens`` whose cumulative document fraction is at least q."""
    return histogram.select(
        F.explode(_quantiles_at_row(quantiles)).alias("quantile"), "n_tokens"
    )


def _quantiles_at_row(quantiles: Sequence[float]) -> Column:
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("Quantiles lie between 0 and 1.")
    n_shorter_docs = F.col("total_docs") - F.col("docs_at_least")

    def row_contains_quantile(quantile: Column) -> Column:
        rank = F.greatest(F.ceil(quantile * F.col("total_docs")), F.lit(1))
        return rank.between(n_shorter_docs + 1, n_shorter_docs + F.col("n_docs"))

    # Use decimals to keep ranks exact: in floating point, 0.07 * 100 is slightly greater than 7.
    decimal_quantiles = F.array(
        *[F.lit(Decimal(str(quantile))) for quantile in quantiles]
    ).cast("array<decimal(13, 12)>")
    return F.filter(decimal_quantiles, row_contains_quantile).cast("array<double>")


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``docs_cut``) and remaining tokens (``truncated_tokens``) per ``context_limit``."""
    by_limit = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )

    def get_total_over_limit(suffix_sum_column: str) -> Column:
        return F.max(
            F.when(
                F.col("n_tokens") > F.col("context_limit"), F.col(suffix_sum_column)
            ).otherwise(0)
        )

    n_truncated_docs = get_total_over_limit("docs_at_least")
    remaining_tokens = (
        F.max("total_tokens")
        - get_total_over_limit("tokens_at_least")
        + F.col("context_limit") * n_truncated_docs
    )
    return by_limit.groupBy("context_limit").agg(
        n_truncated_docs.alias("docs_cut"), remaining_tokens.alias("truncated_tokens")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the corpus length histogram, excluding EOS tokens, with the ``quantiles`` that fall on each length."""
    encoding = Encoding.standard(tokenizer_dir, end_id=None)
    histogram = build_length_histogram(
        read_table(spark, data_dir, "documents"), encoding
    )
    return histogram.withColumn("quantiles", _quantiles_at_row(REPORTED_QUANTILES))
