"""Tests that results are unchanged when tasks fail partway through and are retried."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext

from studypulse.llm.encoding import Encoding
from studypulse.llm.packing import assemble_sequences, pack_documents
from studypulse.llm.repeated_passages import compute_repeat_removals
from studypulse.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents, unpack_token_ids, generate_prose

TEXTS = [generate_prose(seed, 5 + seed) for seed in range(60)]


@pytest.fixture(autouse=True)
def first_attempts_die(spark, configure, monkeypatch):
    """Fail the first attempt of every mapInArrow task after it has emitted partial output."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if len(batch) and TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("A failure made up for the test.")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_shards_from_failed_attempts_are_ignored(spark, plain_ids, tmp_path):
    write_token_files(
        documents(spark, enumerate(TEXTS)),
        str(tmp_path),
        Encoding.standard(),
        shard_tokens=500,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row["start"]
    )
    assert [unpack_token_ids(row["ids"]) for row in actual] == [
        [*plain_ids(text), 2] for text in TEXTS
    ]
    assert (
        len(list(tmp_path.glob("*.tok")))
        > spark.read.parquet(str(tmp_path / "manifest")).count()
    )


def test_every_token_is_packed_exactly_once(spark, plain_ids):
    packed_df = pack_documents(
        documents(spark, enumerate(TEXTS)), Encoding.standard(), capacity=128
    )
    sequences = [
        unpack_token_ids(row["ids"]) for row in assemble_sequences(packed_df).collect()
    ]
    assert max(map(len, sequences)) <= 128
    expected = Counter(id_ for text in TEXTS for id_ in [*plain_ids(text), 2])
    assert Counter(id_ for ids in sequences for id_ in ids) == expected


def test_retried_windows_are_not_counted_as_duplicates(spark):
    actual = compute_repeat_removals(
        documents(spark, enumerate([*TEXTS, TEXTS[50]]))
    ).collect()
    assert len(actual) == len(TEXTS) + 1
    assert {row["doc_id"]: row["n_removed"] for row in actual if row["n_removed"]} == {
        50: 55,
        60: 55,
    }
