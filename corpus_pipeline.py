"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Texts are never
truncated, rows are not dropped for having a null id, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studypulse.llm.corpus import read_table, stored
from studypulse.llm.encoding import Encoding
from studypulse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from studypulse.llm.packing import pack_documents, with_checksums
from studypulse.llm.quality import drop_low_quality
from studypulse.llm.repeated_passages import remove_repeats
from studypulse.llm.secret_scan import redact_secrets


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are kept."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (five-word shingle similarity of at least 0.8).

    Identical rows are deduplicated. Documents with no words or a null id are never matched and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words, and drop documents that become empty.

    Duplicate rows match each other, so passages are removed from all copies. Null and empty texts are unchanged.
    """
    return remove_repeats(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and null and empty texts are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence.

    Duplicate rows are each packed. A null or empty text is encoded as just the end-of-text token.
    """
    return with_checksums(pack_documents(docs, Encoding.standard()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
