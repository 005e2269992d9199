"""Test near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from studypulse.llm import near_duplicates
from studypulse.llm.definitions import NEAR_DUPLICATE_CLUSTERS_SQL
from studypulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    minhash_near_dedup,
    cluster_near_duplicates,
)
from studypulse.llm.sketching import compute_similarity_sketches
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    run_sql,
    reference_component_ids,
    split_words,
)


def reference_clusters(texts: list[str | None], shingle_size: int) -> list[dict]:
    word_lists = [
        [word.encode().lower() for word in split_words(text)] for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in reference_component_ids(
            range(len(texts)), edges
        ).items()
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    supersets = (
        np.random.default_rng(union).integers(0, 2**63, (200, union)).astype(np.uint64)
    )
    hash_sets = [
        hashes
        for superset in supersets
        for hashes in (superset, superset[: union * 4 // 5])
    ]
    set_indices = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    sketches = compute_similarity_sketches(
        np.concatenate(hash_sets), set_indices, len(hash_sets), 128
    )
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < 2**64 - 1
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5
    assert (
        compute_similarity_sketches(hash_sets[0], set_indices[:union], 1, 128)
        == sketches[0]
    ).all()


@pytest.mark.parametrize(("size", "block_words"), [(2, 1 << 18), (5, 2048)])
def test_handles_large_clusters_transitive_chains_and_threshold_boundary(
    spark, monkeypatch, size, block_words
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WORDS", block_words)
    original = generate_prose(1, 120)
    words = [f"w{n}" for n in range(400)]
    long_text = generate_prose(2, 20_000)
    variants = [
        make_near_duplicate(original, seed, 1 + seed % (24 // size))
        for seed in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(200, -1, -10)]
    boundary_texts = [" ".join(words[300 : 300 + n + size - 1]) for n in (50, 40, 31)]
    short_texts = ["One", "ONE", "É", "é", "a b", "A  B", "a b a b a b a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *[variants[9]] * 90,
        *chain,
        *boundary_texts,
        *short_texts,
        long_text,
        make_near_duplicate(long_text, 1, 99),
    ]
    actual = cluster_near_duplicates(
        documents(spark, enumerate(texts), ["node", "bands"]), SimilarityConfig(size)
    )
    assert_same_rows(actual.drop("text_hash"), reference_clusters(texts, size))


def test_prunes_shared_template_candidates_without_missing_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WORDS", 512)
    texts = [
        f"{generate_prose(1, 200)} {generate_prose(seed, 36)}" for seed in range(2, 302)
    ]
    texts += [make_near_duplicate(texts[seed], seed, 4) for seed in range(250, 270)]
    max_cell_sizes = []
    original_links_in_cells = near_duplicates._links_in_cells

    def record_max_cell_size(members, *args):
        max_cell_sizes.append(
            members.groupBy("cell").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_links_in_cells(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_cells", record_max_cell_size)
    actual = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(actual.drop("text_hash"), reference_clusters(texts, 5))
    assert actual.filter("NOT kept").count() == 20
    assert max_cell_sizes[0] > 200 and max_cell_sizes[1] <= 40


def test_skewed_doc_ids_do_not_increase_tile_size(spark, monkeypatch):
    original = generate_prose(1, 200)
    duplicate_rows = [(1, original)] * 2000 + [(2, make_near_duplicate(original, 1, 1))]
    shared_id_rows = [(0, generate_prose(seed, 200)) for seed in range(2, 500)] + [
        (3, make_near_duplicate(generate_prose(2, 200), 1, 1))
    ]
    max_tile_sizes = []
    original_map_groups = near_duplicates.map_groups

    def record_max_tile_size(tiles, keys, *args):
        max_tile_sizes.append(
            tiles.groupBy(*keys).count().agg({"count": "max"}).first()[0] or 0
        )
        return original_map_groups(tiles, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", record_max_tile_size)
    actual = cluster_near_duplicates(
        documents(spark, duplicate_rows + shared_id_rows)
    ).select("doc_id", "component_id")
    assert Counter(map(tuple, actual.collect())) == {
        (1, 1): 2000,
        (2, 1): 1,
        (0, 0): 498,
        (3, 0): 1,
    }
    assert max(max_tile_sizes) == 2


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        minhash_near_dedup(spark, sample_dir),
        run_sql(sample_dir, NEAR_DUPLICATE_CLUSTERS_SQL),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (5, text),
        (5, text),
        (6, make_near_duplicate(text, 1, 1)),
        (6, other_text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    df = documents(spark, rows, ["id", "text_hash", "kept"])
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.dtypes == df.dtypes
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(5, text), (None, text), (7, None), (8, "")]
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
