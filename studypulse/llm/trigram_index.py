"""An inverted index from trigrams to documents, built and searched with built-in Spark functions.

Posting lists are split into blocks of 64 consecutive document ids, each stored as a bitmap. This spreads
high-frequency trigrams across tasks to avoid skew and lets postings be intersected with bitwise operations.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studypulse.llm.corpus import select_texts
from studypulse.llm.trigram_query import TrigramQuery


def posting_position(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """Return a document's block and bit index. If rows collide, a match on one makes all of them candidates."""
    doc_key = F.coalesce(doc_id, F.xxhash64(text))
    return F.shiftright(doc_key, 6), doc_key.bitwiseAND(63).cast("int")


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, block, bitmap)`` postings for the given lowercase trigrams (default: all ASCII trigrams)."""
    block, bit = posting_position(F.col("doc_id"), F.col("text"))
    # Cast to binary, because indexing a string by character position requires a linear scan.
    texts = select_texts(documents).select(
        block.alias("block"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bitmap"),
        F.col("text").cast("binary").alias("bytes"),
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    trigram = F.substring("bytes", F.col("start"), 3).cast("string")
    is_indexed = (
        trigram.rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else trigram.isin(_expand_case_variants(trigrams))
    )
    occurrences = texts.withColumn("start", F.explode(starts)).filter(is_indexed)
    return occurrences.groupBy(F.lower(trigram).alias("trigram"), "block").agg(
        F.bit_or("bitmap").alias("bitmap")
    )


def _expand_case_variants(trigrams: Collection[str]) -> list[str]:
    variants_per_trigram = (
        product(*zip(trigram, trigram.upper(), strict=True)) for trigram in trigrams
    )
    return sorted(
        {"".join(chars) for variants in variants_per_trigram for chars in variants}
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` matching any query, with a ``candidates`` array of bitmaps in query order."""
    query_trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    def get_bitmap(trigram: str) -> Column:
        return F.coalesce(F.col("postings")[trigram], F.lit(0))

    candidates = F.array(
        *[
            query.evaluate(get_bitmap, Column.bitwiseAND, Column.bitwiseOR)
            for query in queries
        ]
    )
    candidates_df = blocks.select(
        "block", candidates.cast("array<long>").alias("candidates")
    )
    return candidates_df.filter(F.exists("candidates", lambda bitmap: bitmap != 0))
