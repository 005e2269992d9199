"""Filter out rows whose keys cannot match before they are shuffled.

The Bloom filter has a bounded size, so it can be broadcast regardless of the number of keys. It has no
false negatives but allows false positives, so an exact join or aggregation must follow.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studypulse.storage.folders import materialize, input_size_exceeds

# Each key sets one bit in each word of its block. The bitset takes at most 32 MB.
_BLOCKS = 1_000_000
_WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")
_WORTH_SIFTING_BYTES = 16 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that treats null as a regular key. Equal keys always get the same result."""

    keys: StructType
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a Bloom filter from a DataFrame containing only key columns."""
        block, masks = _bloom_position(keys.schema)
        words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
        return cls(keys.schema, keys.groupBy(block.alias("_block")).agg(*words))

    def stored(self) -> BloomFilter:
        """Return an eagerly materialized copy, so that the filter is computed only once."""
        return replace(self, blocks=materialize(self.blocks, "sieve"))

    def split(
        self, rows: DataFrame, also_pass: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those that may match a key or that satisfy ``also_pass``, and the rest."""
        block, masks = _bloom_position(self.keys)
        joined = rows.join(F.broadcast(self.blocks), block == F.col("_block"), "left")
        might_match = reduce(
            operator.and_,
            [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()],
        )
        is_candidate = F.coalesce(
            might_match if also_pass is None else might_match | also_pass, F.lit(False)
        )
        return joined.filter(is_candidate).drop("_block", *_WORDS), joined.filter(
            ~is_candidate
        ).drop("_block", *_WORDS)


def _bloom_position(key_schema: StructType) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and per-word bit masks. Casting makes equal numbers of different types hash alike."""
    key_hash = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in key_schema]
    )
    positions = {
        word: F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORDS)
    }
    masks = {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        for word, shift in positions.items()
    }
    return F.pmod(F.shiftright(key_hash, 6 * len(_WORDS)), F.lit(_BLOCKS)), masks


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a batch DataFrame with input files large enough to justify a Bloom filter."""
    return not rows.isStreaming and input_size_exceeds(rows, _WORTH_SIFTING_BYTES)


def prefilter_for_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter to ``facts``, if it is large, ahead of an inner or semi join on ``keys``.

    Large tables also get a sort-merge join hint. Neither side then has to fit in memory, and the output
    is clustered by key, so values repeated by the join compress well when written.
    """
    return (
        BloomFilter.of(keys).split(facts)[0].hint("merge")
        if should_use_bloom_filter(facts)
        else facts
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row. Only key columns are shuffled."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_n_rows"))
        .filter("_n_rows > 1")
        .select(*keys)
    )
