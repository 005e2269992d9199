"""Find and redact credentials using only built-in Spark functions.

Each rule's pattern is converted to a trigram query. The trigram index returns candidate documents, and
the regex runs only on those. A rule without required trigrams runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.corpus import (
    wrap_documents,
    wrapped_doc_id,
    wrapped_text,
    read_table,
    stored,
    unwrap_documents,
)
from studypulse.llm.trigram_index import build_index, posting_position, search_index
from studypulse.llm.trigram_query import TrigramQuery

REDACTED = "[REDACTED]"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule matching ``secret`` directly after the prefix ``lead``, which is excluded from the span.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_chars`` are dropped after
    matching. Patterns must be valid in both Python and Java and have no capturing groups.
    """

    kind: str
    secret: str
    lead: str = ""
    min_chars: int = 1

    def __post_init__(self):
        if re.compile(self.pattern).groups != 1 or re.fullmatch(self.secret, ""):
            raise ValueError(
                f"The rule {self.kind} must neither capture groups nor match an empty secret."
            )

    @property
    def pattern(self) -> str:
        """The full regex, with the secret as its only capturing group."""
        return f"(?:{self.lead})({self.secret})"


# Assignments to sensitive names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\x20\r\n]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "bearer",
        r"[A-Za-z0-9+/_.~=-]{20,}",
        lead=r"(?i:authorization:\x20*bearer)\x20+",
    ),
    SecretRule("url_password", r"[^\x00-\x20/@]++(?=@)", lead=r"://[^\x00-\x20/:@]++:"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` as ``(kind, start, end)`` in code points, end exclusive.

    Spans are ordered by start, then by rule; spans from different rules may overlap. ``index`` is a
    precomputed ``build_index`` result for the same documents. If omitted, an index is built for the
    trigrams the rules need.

    Each row is scanned on its own text, even if its id is null or duplicated. Null or empty text has
    no spans. Other columns are ignored, and empty input produces empty output.
    """
    return _with_spans(documents, rules, index).select(
        wrapped_doc_id().alias("doc_id"), "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = REDACTED,
) -> DataFrame:
    """Replace each secret with ``marker``, preserving all rows and columns.

    Overlapping or adjacent spans share one marker. ``n_chars``, if present, is recomputed for redacted
    texts. Other texts, including nulls, are unchanged.
    """
    spans = F.col("spans")
    max_ends = F.col("reach")
    utf32_text = F.col("wide")

    def slice_text(start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(_UTF32_BOM),
                F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def redact_span(span: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
        is_interval_start = (i == 0) | (span["start"] > prev_end)
        return F.when(
            is_interval_start,
            F.concat(slice_text(prev_end, span["start"]), F.lit(marker)),
        )

    # UTF-32 uses four bytes per character, so slicing does not need to scan from the start of the text.
    prepared = _with_spans(documents, rules, index).withColumns(
        {
            "wide": F.when(F.size(spans) > 0, F.encode(wrapped_text(), "UTF-32")),
            "reach": _prefix_scan(spans["end"], F.greatest),
        }
    )
    suffix = slice_text(F.array_max(max_ends), F.shiftright(F.length(utf32_text), 2))
    redacted = F.when(
        utf32_text.isNotNull(),
        F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix),
    )
    return unwrap_documents(
        prepared.withColumn("redacted", redacted), F.col("redacted")
    )


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule: query for rule in rules if (query := TrigramQuery.of(rule.pattern))
    }
    block, bit = posting_position(wrapped_doc_id(), wrapped_text())
    df = wrap_documents(documents).withColumns({"block": block, "bit": bit})
    if queries:
        if index is None:
            index = build_index(
                documents,
                set().union(*[query.trigrams() for query in queries.values()]),
            )
        df = df.join(
            stored(search_index(index, list(queries.values())), "candidates"),
            "block",
            "left",
        )
    is_candidate = {
        rule: F.getbit(F.col("candidates")[i], "bit") == 1
        for i, rule in enumerate(queries)
    }

    def extract_secrets(rule: SecretRule) -> Column:
        return F.when(
            is_candidate.get(rule, F.lit(True)),
            F.regexp_extract_all(wrapped_text(), F.lit(rule.pattern), 1),
        )

    with_secrets = df.select(
        "document",
        *[extract_secrets(rule).alias(f"secrets_{i}") for i, rule in enumerate(rules)],
    )
    rule_spans = [
        _locate_secret_spans(wrapped_text(), F.col(f"secrets_{i}"), rule, i)
        for i, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    return with_secrets.select(
        "document", F.transform(spans, label_span).alias("spans")
    )


def _locate_secret_spans(
    text: Column, secrets: Column, rule: SecretRule, rule_index: int
) -> Column:
    """Return ``(start, rule, end)`` for each secret, or null if there are none.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """
    gaps = F.split(text, rule.pattern)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def build_span(secret: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(secret)).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
        )
        return F.when(F.length(secret) >= rule.min_chars, span)

    ends = _prefix_scan(segment_lengths, lambda x, acc: x + acc)
    return F.when(
        F.size(secrets) > 0, F.array_compact(F.zip_with(secrets, ends, build_span))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride each pass (Hillis-Steele scan)."""

    def apply_pass(totals: Column, stride: Column) -> Column:
        def combine_at_stride(total: Column, i: Column) -> Column:
            return combine(total, F.coalesce(F.get(totals, i - stride), F.lit(0)))

        return F.when(
            stride < F.size(totals), F.transform(totals, combine_at_stride)
        ).otherwise(totals)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))"),
        values,
        apply_pass,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
