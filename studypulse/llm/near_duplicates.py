"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a sketch for each document and keep one representative per distinct shingle set.
2. Assign sketches that match on a whole band to the same locality-sensitive hashing (LSH) bucket.
3. Compare each bucket's members with its pivot (the smallest id). This connects most of each
   duplicate cluster in time linear in its size.
4. If a bucket still spans several clusters, compare members outside the largest cluster with all other
   members so that no edge is missed. Only this step can be superlinear, so hot cells (oversized
   comparison groups) are first pruned of documents with too many unique shingles to match any other.

Candidate pairs are never materialised. Texts are grouped into bounded-size tiles, where their full
shingle sets are compared exactly. Each tile emits only the edges needed to connect its matching members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import offsets_of, union_components
from studypulse.llm.corpus import (
    wrap_documents,
    wrapped_doc_id,
    wrapped_text,
    read_table,
    skew_aware_join,
    stored,
    select_texts,
    unwrap_documents,
)
from studypulse.llm.sketching import (
    compute_band_keys,
    exact_shingles,
    hashed_shingles,
    compute_intersection_sizes,
    compute_similarity_sketches,
)
from studypulse.llm.words import Words
from studypulse.llm.workers import map_batches, map_groups
from studypulse.operators.graph import connected_components
from studypulse.operators.skew import with_group_totals

# A tile compares two blocks. These are the approximate word count and document limit per block.
_BLOCK_WORDS = 1 << 18
_BLOCK_DOCUMENTS = 512
_HOT_CELL_BLOCKS = 8
# Document ids may not be unique, so the join key also includes the text hash.
_TEXT_KEY = ["node", "text_hash"]
_MEMBER_COLUMNS = (*_TEXT_KEY, "weight", "n_shingles")
_SKETCH_SCHEMA = "doc_id long, text_hash long, n_words long, n_shingles long, fingerprint string, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are n-grams of ``shingle_words`` words with A to Z lowercased; a shorter text is a single
    shingle. ``miss_rate`` is the probability that a pair exactly at the threshold shares no LSH bucket.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy ``miss_rate``."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if band_match_prob >= 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, text_hash, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows with a
    null id, null text or no words never match and are always kept. Rows with duplicate ids each get a
    result; because edges connect ids, different texts with the same smallest id end up in the same
    cluster. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    sketches = stored(
        map_batches(texts, partial(_sketch_batch, similarity), _SKETCH_SCHEMA),
        "sketches",
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    shingle_sets = stored(
        _deduplicate_shingle_sets(sketches.filter(is_eligible)), "sets"
    )

    components = _find_bucket_components(
        _find_candidate_buckets(shingle_sets),
        texts.withColumnRenamed("doc_id", "node"),
        similarity,
    )
    clusters = _with_component_labels(shingle_sets, components).select(
        "fingerprint", "label"
    )
    rows = sketches.drop("bands")
    clustered = skew_aware_join(
        rows.filter(is_eligible), clusters, "fingerprint", "doc_id"
    )
    return clustered.unionByName(
        rows.filter(~is_eligible).withColumn("label", F.col("doc_id"))
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "label AS component_id",
        "doc_id <=> label AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates`` with all their columns, deduplicated by id and text."""
    representatives = cluster_near_duplicates(documents, similarity).filter("kept")
    keys = representatives.select(
        F.coalesce("doc_id", "text_hash").alias("id"), "text_hash"
    )
    text_hash = F.xxhash64(wrapped_text())
    keyed = wrap_documents(documents).withColumns(
        {"id": F.coalesce(wrapped_doc_id(), text_hash), "text_hash": text_hash}
    )
    return unwrap_documents(
        keyed.join(keys, keys.columns, "left_semi").dropDuplicates(keys.columns)
    )


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    n_bands = similarity.n_bands
    shingles, doc_idx = hashed_shingles(words, similarity.shingle_words)
    sizes = np.bincount(doc_idx, minlength=len(batch))
    keys = compute_band_keys(
        compute_similarity_sketches(
            shingles, doc_idx, len(batch), n_bands * similarity.band_rows
        ),
        n_bands,
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "n_shingles": sizes,
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(shingles[start:end])
            for start, end in pairwise(offsets_of(sizes))
        ],
        "bands": pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, n_bands), keys.ravel()
        ),
    }


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its smallest id as ``node``, that row's text hash and a block ``weight``."""
    weight = F.least(
        F.greatest(F.max("n_words"), F.lit(_BLOCK_WORDS // _BLOCK_DOCUMENTS)),
        F.lit(_BLOCK_WORDS // 2),
    )
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
    text_key_aggs = [
        F.min("doc_id").alias("node"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
    ]
    return sketches.groupBy("fingerprint").agg(
        *text_key_aggs, weight.alias("weight"), *sketch_aggs
    )


def _find_candidate_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` with multiple nodes, using the smallest node as its ``pivot``."""
    members = shingle_sets.select(F.explode("bands").alias("bucket"), *_MEMBER_COLUMNS)
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = stored(node_ranges.filter("pivot < last").drop("last"), "pivots")
    return stored(skew_aware_join(members, pivots, "bucket", "node"), "buckets")


def _find_bucket_components(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components of matches within buckets. Buckets sharing a pivot are compared as one cell."""
    candidate_keys = buckets.select(_TEXT_KEY).distinct()
    texts = stored(
        texts.join(candidate_keys, _TEXT_KEY, "left_semi").dropDuplicates(_TEXT_KEY),
        "candidates",
    )
    with_pivots = buckets.selectExpr(
        "pivot AS cell", *_MEMBER_COLUMNS, "bigint(node = pivot) AS label"
    ).distinct()
    components = connected_components(
        _links_in_cells(stored(with_pivots, "members"), texts, similarity)
    )

    labelled = stored(
        _with_component_labels(buckets.drop("pivot"), components), "labelled"
    )
    label_ranges = with_group_totals(
        labelled, ["bucket"], ["node"], cell=(F.min, "label"), last=(F.max, "label")
    )
    unresolved = stored(
        label_ranges.filter("cell < last")
        .select("cell", *_MEMBER_COLUMNS, "label")
        .distinct(),
        "members",
    )
    edges = _links_in_cells(
        _prune_isolated_members(unresolved, texts, similarity), texts, similarity
    )
    return connected_components(
        edges.unionByName(components.withColumnRenamed("component", "peer"))
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        rows.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _prune_isolated_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of hot cells that provably match no other member, such as pages sharing only a template.

    A shingle unique to one text across all hot cells adds to every pairwise union but to no intersection.
    """
    cells = members.groupBy("cell").agg(
        F.sum("weight").alias("total"), F.min("n_shingles").alias("smallest")
    )
    hot_cells = cells.filter(F.col("total") > _HOT_CELL_BLOCKS * _BLOCK_WORDS).drop(
        "total"
    )
    if hot_cells.isEmpty():
        return members
    flagged = skew_aware_join(
        members, stored(hot_cells, "crowds"), "cell", "node", "left"
    )
    hot_texts = texts.join(
        flagged.filter("smallest IS NOT NULL").select(_TEXT_KEY).distinct(),
        _TEXT_KEY,
        "left_semi",
    )
    unique_counts = (
        map_batches(
            hot_texts,
            partial(_list_shingles, similarity),
            "node long, text_hash long, shingle long",
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("other"),
        )
        .filter("text_hash = other")
        .groupBy(_TEXT_KEY)
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.col("n_shingles") - F.col("n_own")
    may_match = 100 * max_overlap >= similarity.percent * (
        F.col("n_own") + F.greatest("smallest", max_overlap)
    )
    remaining = flagged.join(unique_counts, _TEXT_KEY, "left").filter(
        F.isnull("smallest") | F.isnull("n_own") | may_match
    )
    return stored(remaining.select(members.columns), "members")


def _list_shingles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles, doc_idx = hashed_shingles(
        Words.of(batch["text"]), similarity.shingle_words
    )
    return {name: batch[name].take(doc_idx) for name in _TEXT_KEY} | {
        "shingle": shingles.view(np.int64)
    }


def _links_in_cells(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, peer)`` edges that connect similar documents across labels within each cell.

    Each cell is split into blocks, with its highest-weight label in separate trailing blocks. Those are
    never compared with each other, so the cost is linear in cell size when one label dominates.
    """
    labels = members.groupBy("cell", "label").agg(F.sum("weight").alias("weight"))
    cells = labels.groupBy("cell").agg(
        F.sum("weight").alias("total"), F.max(F.struct("weight", "label")).alias("main")
    )
    layout = cells.select(
        "cell",
        F.col("main.label").alias("main_label"),
        F.ceil((F.col("total") - F.col("main.weight")) / _BLOCK_WORDS).alias("n_outer"),
        F.when(
            F.col("total") > _BLOCK_WORDS, F.ceil(F.col("main.weight") / _BLOCK_WORDS)
        )
        .otherwise(0)
        .alias("n_main"),
    )
    with_blocks = skew_aware_join(
        members, layout.filter("n_outer > 0"), "cell", "text_hash"
    ).selectExpr(
        "*",
        "if(label = main_label AND n_main > 0, n_outer + pmod(text_hash, n_main), pmod(text_hash, n_outer)) AS block",
    )
    tiles = (
        with_blocks.join(texts, _TEXT_KEY)
        .selectExpr(
            "*",
            "explode(sequence(0, if(block < n_outer, n_outer + n_main, n_outer) - 1)) AS other",
        )
        .selectExpr(
            "cell",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "node",
            "text",
        )
    )
    return map_groups(
        tiles,
        ["cell", "low", "high"],
        partial(_find_links_in_tile, similarity),
        "node long, peer long",
    )


def _find_links_in_tile(similarity: SimilarityConfig, tile: pa.Table) -> dict:
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    left_mask = blocks == tile["low"][0].as_py()
    right_mask = blocks == tile["high"][0].as_py()
    shingles, doc_idx = exact_shingles(Words.of(tile["text"]), similarity.shingle_words)
    sizes = np.bincount(doc_idx, minlength=len(nodes))
    intersection_sizes = compute_intersection_sizes(
        shingles, doc_idx, left_mask, right_mask
    )
    union_sizes = sizes[left_mask, None] + sizes[right_mask] - intersection_sizes
    left, right = np.nonzero(
        (100 * intersection_sizes >= similarity.percent * union_sizes)
        & (intersection_sizes > 0)
    )
    roots = np.arange(len(nodes))
    union_components(
        roots, np.flatnonzero(left_mask)[left], np.flatnonzero(right_mask)[right]
    )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    peers = min_nodes[roots]
    return {"node": nodes[peers != nodes], "peer": peers[peers != nodes]}


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(2, 80)
    ).drop("text_hash")
