"""Test the pipeline on a synthetic corpus with one injected defect per stage, and on the sample dataset."""

from __future__ import annotations

from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from studypulse.llm.corpus import stored
from studypulse.llm.encoding import Encoding
from tests.compare import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    read_table_rows,
)


def decode_packed_texts(chunks: list[dict]) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(Encoding.standard().path)
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["piece"]):
        token_ids_by_doc[chunk["doc_id"]] += memoryview(chunk["ids"]).cast("I")
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_each_stage_removes_only_its_target_defect(spark):
    clean_text = generate_prose(1, 300)
    long_text = generate_prose(2, 20_000)
    shared_passage = generate_prose(3, 54)
    secret = "made-up-4711"
    texts = {
        1: clean_text,
        2: long_text,
        3: " | ".join(generate_prose(4, 100).split()),
        4: make_near_duplicate(clean_text, 1, 2),
        5: f"{generate_prose(5, 90)}\n{shared_passage}",
        6: f"{shared_passage}\n{generate_prose(6, 90)}",
        7: f"{generate_prose(7, 90)} password={secret} {generate_prose(8, 9)}",
        None: generate_prose(9, 90),
    }
    rows = [*texts.items(), (1, clean_text), *enumerate(EDGE_CASE_TEXTS, 100)]
    docs = documents(spark, rows, ["kept", "spans", "document"]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, "unused"), "stage")
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        stage_outputs.append(sorted((row[:2] for row in docs.collect()), key=str))

    del texts[3]
    assert stage_outputs[0] == sorted([*texts.items(), (1, clean_text)], key=str)
    del texts[4]
    assert stage_outputs[1] == sorted(texts.items(), key=str)
    texts |= {5: generate_prose(5, 90), 6: generate_prose(6, 90)}
    assert dict(stage_outputs[2]) == texts
    texts[7] = texts[7].replace(secret, "[REDACTED]")
    assert dict(stage_outputs[3]) == texts
    assert (
        decode_packed_texts(to_records(STAGES[-1][1](spark, docs, "unused"))) == texts
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_empty_input(spark, name, stage):
    assert stored(stage(spark, documents(spark, []), "unused"), name).collect() == []


def test_removes_junk_duplicates_and_secrets_from_sample(spark, sample_dir):
    texts = decode_packed_texts(to_records(run(spark, sample_dir)))
    labels = read_table_rows(sample_dir, "labels")
    assert not any(
        label["doc_id"] in texts for label in labels if label["quality"] == 0
    )
    assert len(set(texts.values())) == len(texts) > 700
    assert (
        0
        < sum(text.count('token = "') for text in texts.values())
        == "".join(texts.values()).count("[REDACTED]")
    )
