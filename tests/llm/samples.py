"""Small synthetic corpora and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from studypulse.llm.encoding import ID_TYPE
from studypulse.operators.bounded import create_local_df

_SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa re si to vu wé zö".split()

# Synthetic edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\u00a0words \u2003 apart\x1c\x85 ",
    "line\r\nline\r\nline\n\n\nline\n \n ",
    "nul\x00inside \ufeffmark 👩\u200d👩\u200d👧 e\u0301 İıK ſ",
    "汉字没有空格。日本語\u3000の文",
    "it's  they're\n\n we'll \n'd 12345 3.14 ...",
    "before  <|endoftext|> after\n\n<|endoftext|><s></s>",
    "x" * 3000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text from random synthetic words, with three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words) - 1), n_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame, with optional extra columns to test name collisions."""
    df = create_local_df(spark, list(rows), "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in extra_columns])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(value: bytes) -> list[int]:
    return np.frombuffer(value, ID_TYPE).tolist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def reference_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id_: {id_} for id_ in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {id_: min(component) for id_, component in components.items()}
