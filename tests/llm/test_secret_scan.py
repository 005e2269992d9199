"""Tests that the indexed secret scan matches a full scan of every text with every pattern."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studypulse.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    secret_scan,
)
from studypulse.llm.trigram_index import build_index, search_index
from studypulse.llm.trigram_query import TrigramQuery
from tests.compare import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
)

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'😀 é ToKen = "{HEX}" and AKIA{"A1" * 8} and AKIA{"A" * 15} {HEX[:23]}',
    "token:token:abcdefg password=12345 passwd=123456 API_KEY' : 'a+b/c.d' apikey=secret=abcdef",
    "to\N{KELVIN SIGN}en=abcdefgh toKen=abcdefgh ſecret=abcdefgh",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'z' * 20} AIza{'y' * 35} eyJ{'g' * 9}.eyJ{'h' * 9}.{'i' * 9}",
    f"Authorization: Bearer {'q' * 24} db://user:p4ss@host:5432/x http://host:80/a@b",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY----- after",
    f"secret={HEX} \ufeff " * 3000,
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(1), rule_index, match.end(1))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[1]) >= rule.min_chars
    ]
    return [
        (RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def passes_trigram_filter(pattern: str, text: str) -> bool:
    query = TrigramQuery.of(pattern)
    return not query or query.evaluate(lambda trigram: trigram in text.lower())


def test_query_extracts_required_trigrams():
    assert TrigramQuery.of("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert [
        passes_trigram_filter("(abc|de?fg)x+hij", text)
        for text in ("hij dfg", "abc hij", "abc", "def hij")
    ] == [1, 1, 0, 0]
    assert [rule.kind for rule in RULES if not TrigramQuery.of(rule.pattern)] == ["hex"]
    assert not any(
        map(TrigramQuery.of, ["abc|d", "(abc)*", "ab.c", "[^a]bc", "(?!abc)", "aéb"])
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "abc", "Bca", "[ab]", "[^a]", ".", "(?i:cab)", r"\b", "(?=a)"]
    ),
    lambda inner: st.tuples(
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "(?:{})?{}", "(?:{})+{}", "{}(?:{}){{2,3}}"]
        ),
        inner,
        inner,
    ).map(lambda parts: parts[0].format(*parts[1:])),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(pattern=PATTERNS)
def test_trigram_filter_has_no_false_negatives(pattern):
    rng = random.Random(0)
    for text in (
        "".join(rng.choices(["a", "b", "abc", "Bca", "CAB", " "], k=6))
        for _ in range(100)
    ):
        if match := re.search(pattern, text):
            assert passes_trigram_filter(pattern, match[0])


def test_search_index_returns_only_documents_matching_query(spark):
    index = build_index(
        documents(
            spark,
            [(1, "xABCDx"), (2, "abc"), (63, "bcd abc"), (64, "ab"), (-1, "abcd")],
        )
    )
    actual = dict(search_index(index, [TrigramQuery.of("abcd")]).collect())
    assert actual == {0: [2 - 2**63], -1: [-(2**63)]}


@pytest.mark.parametrize("keeps_index", [False, True])
def test_spans_match_full_scan(spark, keeps_index):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TEXTS_WITH_SECRETS,
                generate_prose(1, 9000) + TEXTS_WITH_SECRETS[0],
            ]
        ),
        (None, TEXTS_WITH_SECRETS[1]),
        (2, TEXTS_WITH_SECRETS[0]),
        (2, TEXTS_WITH_SECRETS[0]),
    ]
    df = documents(spark, rows, ["spans", "block", "document"])
    actual = to_records(
        find_secrets(df, index=build_index(df) if keeps_index else None)
    )
    spans = Counter(
        (row["doc_id"], *[tuple(span.values()) for span in row["spans"]])
        for row in actual
    )
    assert spans == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    assert {span["kind"] for row in actual for span in row["spans"]} == {
        rule.kind for rule in RULES
    }


def test_match_below_min_length_still_consumes_input():
    secrets = [
        TEXTS_WITH_SECRETS[1][start:end]
        for _, start, end in reference_spans(TEXTS_WITH_SECRETS[1])
    ]
    assert secrets == ["123456", "a+b/c.d", "secret=abcdef"]


def test_secret_scan_matches_reference_on_sample(spark, sample_dir):
    actual = {row["doc_id"]: row for row in to_records(secret_scan(spark, sample_dir))}
    for document in read_table_rows(sample_dir, "documents"):
        row, spans = actual[document["doc_id"]], reference_spans(document["text"])
        assert row["spans"] == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        base_spans = [
            span
            for span in row["spans"].split(",")
            if span.startswith(("assign:", "access:", "hex:"))
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == row["spans"].count(kind)
            for kind in ("assign", "access", "hex")
        )
    assert any(row["n_hex"] for row in actual.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (0, None),
        (1, "clean  text"),
        (2, f'😀 token="x{HEX}.{HEX}y"\ufeff!'),
        (3, HEX),
        (None, TEXTS_WITH_SECRETS[-1]),
    ]
    df = documents(spark, rows, ["wide", "spans"]).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_secrets(df)
    assert redacted_df.dtypes == df.dtypes
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in to_records(redacted_df)
    } == {
        0: (None, -1),
        1: ("clean  text", -1),
        2: ('😀 token="[REDACTED]"\ufeff!', 22),
        3: ("[REDACTED]", 10),
        None: ("secret=[REDACTED] \ufeff " * 3000, 60_000),
    }


def test_rule_validates_capture_groups():
    with pytest.raises(ValueError, match="capture"):
        SecretRule("pin", r"(\d{4})")


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
