"""Tests for BPE dropout: parity with sentencepiece and a sequential reference, plus round-trip decoding."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from studypulse.llm.arrays import mix
from studypulse.llm.encoding import resolve_tokenizer_path
from studypulse.llm.merge_dropout import PieceModel
from studypulse.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    sentencepiece_dropout,
)
from tests.compare import assert_same_rows, to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_prose,
    read_table_rows,
)

MODEL_NAME = "piece_bpe_32k.model"
TEXTS = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [
    generate_prose(1, 40),
    "thinning" * 12,
    " " * 70 + "a",
    "=" * 64,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(MODEL_NAME))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_NAME))


def encode_to_lists(
    model: PieceModel, texts: list[str], dropout: float, key: int = 5
) -> list[list[int]]:
    ids, offsets = model.encode(texts, np.full(len(texts), key, np.uint64), dropout)
    assert model.decode(ids, offsets) == texts
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_bpe_dropout(
    processor: SentencePieceProcessor, text: str, dropout: float, key: int = 5
) -> list[int]:
    symbols = dict(enumerate(text and "▁" + text.replace(" ", "▁")))
    dropped_merges = set()
    while candidates := [
        (-processor.get_score(piece), left, right, piece)
        for left, right in pairwise(symbols)
        if (piece := processor.piece_to_id(symbols[left] + symbols[right])) > 258
        and (left, piece) not in dropped_merges
    ]:
        _, left, right, piece = min(candidates)
        if (
            mix(np.array([key + left * processor.vocab_size() + piece], np.uint64))[0]
            / 2**64
            < dropout
        ):
            dropped_merges.add((left, piece))
        else:
            symbols[left] += symbols.pop(right)
    symbol_pieces = [
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for s in symbols.values()
    ]
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


def test_zero_dropout_matches_sentencepiece(model, library, sample_dir):
    texts = [
        *TEXTS,
        "ab" * 5000,
        *[row["text"] for row in read_table_rows(sample_dir, "documents")],
    ]
    assert encode_to_lists(model, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_sequential_reference(model, library, dropout):
    assert encode_to_lists(model, TEXTS, dropout) == [
        reference_bpe_dropout(library, text, dropout) for text in TEXTS
    ]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("▁ the\n"), max_size=4))
def test_arbitrary_text_round_trips(model, library, texts):
    assert [library.decode(ids) for ids in encode_to_lists(model, texts, 0.3)] == texts


def test_token_ids_depend_on_seed_not_partitioning(spark):
    path = resolve_tokenizer_path(MODEL_NAME)
    text = generate_prose(1, 300)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(2, 30_000)]),
        (100, text),
        (100, text),
        (101, text),
        (None, text),
    ]
    df = documents(spark, rows, ["key", "ids"])
    encoded_df = encode_pieces(df, path)
    assert_same_rows(encoded_df, encode_pieces(df.coalesce(1), path))
    assert_same_rows(
        decode_pieces(encoded_df, path),
        [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows],
    )
    same_text_df = encoded_df.union(encode_pieces(df, path, seed=1)).filter(
        "doc_id >= 100 OR doc_id IS NULL"
    )
    assert same_text_df.select("ids").distinct().count() == 6


def test_dropout_is_lossless_and_increases_token_count_on_sample(
    spark, sample_dir, library
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = to_records(sentencepiece_dropout(spark, sample_dir))
    assert {
        row["doc_id"]: library.decode(unpack_token_ids(row["ids"])) for row in actual
    } == texts
    assert all(row["lossless"] for row in actual)
    assert (
        1.02
        < sum(row["n_tokens"] for row in actual)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.3
    )


def test_empty_input(spark):
    assert (
        encode_pieces(
            documents(spark, []), resolve_tokenizer_path(MODEL_NAME)
        ).collect()
        == []
    )
