"""Encode documents as SentencePiece ids with seeded merge dropout (BPE-dropout), and decode them.

Different seeds give different segmentations of the same corpus, for example one per epoch. Every
segmentation decodes losslessly. Without dropout the ids match the ``sentencepiece`` library, except
that a literal U+2581 uses byte fallback, since the library would turn it into a space.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import to_binary_array, to_byte_buffers
from studypulse.llm.corpus import read_table, select_texts
from studypulse.llm.encoding import ID_TYPE, resolve_tokenizer_path
from studypulse.llm.merge_dropout import PieceModel
from studypulse.llm.workers import map_batches

DROPOUT = 0.1


@cache
def _load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(
    documents: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for each row, plus ``lossless``, the result of a round-trip check.

    Token ids depend only on the seed, document id and text. Duplicate rows get the same token ids, while
    the same text under another document id is sampled separately. A null id is treated like any other.
    Null or empty text has no tokens. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate lies between 0 and 1.")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        model = _load_model(model_path)
        texts = batch["text"].to_pylist()
        ids, offsets = model.encode(
            texts, batch["key"].to_numpy().view(np.uint64), dropout
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
            "lossless": [
                text == decoded
                for text, decoded in zip(texts, model.decode(ids, offsets), strict=True)
            ],
        }

    keyed = select_texts(documents).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    return map_batches(
        keyed, encode_batch, "doc_id long, n_tokens long, ids binary, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``. Null ``ids`` decode to an empty string."""

    def decode_batch(batch: pa.RecordBatch) -> dict:
        data, offsets = to_byte_buffers(batch["ids"].fill_null(b""))
        texts = _load_model(model_path).decode(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )
        return {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}

    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode_batch,
        "doc_id long, text string",
    )


def sentencepiece_dropout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the 32,000-piece vocabulary and 10% merge dropout, and check the round trip."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(read_table(spark, data_dir, "documents"), model_path)
