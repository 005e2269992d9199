"""Test quality signals against a Python reference, and the label model against known and held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from studypulse.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from studypulse.llm.quality import (
    assess_quality,
    drop_low_quality,
    measure,
    quality_rules,
)
from tests.compare import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    split_words,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_signals(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def junk(seed: int) -> str:
    """Generate synthetic low-quality text using one of four corruption patterns, selected by ``seed``."""
    words = split_words(generate_prose(seed, 80))
    variants = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:12] * 6)),
    ]
    return variants[seed % 4]


def test_signals_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [" ".join(rng.choices("ab", k=size)) for size in range(0, 60, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
        "#*$%&|<>@",
        generate_prose(1, 40_000) + "\n" + generate_prose(1, 27),
    ]
    rows = to_records(measure(documents(spark, enumerate(texts))))
    actual = {row["doc_id"]: [row[name] for name in SIGNALS] for row in rows}
    assert actual == {
        doc_id: reference_signals(text) for doc_id, text in enumerate(texts)
    }


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    junk_accuracies = [0.9, 0.8, 0.7, 0.5, 0.3]
    vote_counts = Counter()
    for _ in range(20_000):
        true_label = GOOD if rng.random() < 0.6 else JUNK
        correct_flags = [
            rng.random() < (0.95 if true_label == GOOD else accuracy)
            for accuracy in junk_accuracies
        ]
        vote_counts[
            tuple(
                (
                    ABSTAIN
                    if rng.random() < 0.2
                    else true_label if is_correct else -true_label
                )
                for is_correct in correct_flags
            )
        ] += 1
    model = LabelModel.fit(vote_counts, 5)
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx([0.95] * 5, abs=0.04)
    assert model.accuracy_on_junk == pytest.approx(junk_accuracies, abs=0.09)
    assert model.probability((ABSTAIN,) * 5) == pytest.approx(model.good_share)


def test_tolerates_single_negative_vote_but_rejects_junk(spark):
    unpunctuated = generate_prose(7, 200).replace(".", "")
    texts = [
        unpunctuated,
        *[generate_prose(seed, 25 + 5 * seed) for seed in range(60)],
        *map(junk, range(12)),
    ]
    results_by_id = {
        row["doc_id"]: row
        for row in to_records(assess_quality(documents(spark, enumerate(texts))))
    }
    assert results_by_id[0]["votes"]["sentences"] == JUNK
    assert [
        doc_id for doc_id in sorted(results_by_id) if results_by_id[doc_id]["kept"]
    ] == list(range(61))
    assert not any(row["base_failed"] for row in results_by_id.values())


def test_predictions_match_held_out_labels(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row for row in to_records(quality_rules(spark, sample_dir))
    }
    for document in read_table_rows(sample_dir, "documents"):
        row, expected = results_by_id[document["doc_id"]], reference_signals(
            document["text"]
        )
        assert [row[name] for name in SIGNALS] == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        predictions = [
            results_by_id[label["doc_id"]]["kept"]
            for label in labels
            if label["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= 0.97 * len(predictions) > 0


def test_drop_low_quality_filters_per_row_and_preserves_schema(spark):
    good_text = generate_prose(3, 90)
    df = documents(
        spark,
        [(1, good_text), (1, good_text), (1, junk(0)), (None, good_text), (None, None)],
        ["kept", "text_hash"],
    )
    filtered = drop_low_quality(df)
    assert filtered.dtypes == df.dtypes
    assert Counter(map(tuple, filtered.collect())) == {
        (1, good_text, "extra", "extra"): 2,
        (None, good_text, "extra", "extra"): 1,
    }


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
