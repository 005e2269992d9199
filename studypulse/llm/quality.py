"""Score document quality with weak supervision: rules vote or abstain, and a label model weights the votes.

All per-document processing uses built-in Spark expressions. The model is fitted on corpus-wide
vote pattern counts, and there are at most ``3 ** len(rules)`` distinct patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    wrap_documents,
    wrapped_doc_id,
    wrapped_text,
    read_table,
    stored,
    select_texts,
    unwrap_documents,
)
from studypulse.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel

REPEAT_WINDOW = 8
# Documents matching this condition are rejected regardless of the votes.
UNUSABLE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Patterns for the character-level signals.
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_NON_LETTER = rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"
_LETTERLESS_WORD = rf"\x20{_NON_LETTER}++(?![^\x20])"
_SENTENCE_ENDS = list(".!?\"'”»…。")


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on the ``measure`` signals. Abstains if neither holds."""

    name: str
    junk_if: str
    good_if: str

    def vote(self) -> Column:
        """Return the vote expression: 1 for good, -1 for junk, 0 to abstain."""
        return (
            F.when(F.expr(self.junk_if), JUNK)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "shouting", "n_exclamations > 0.3 * n_words", "n_exclamations < 0.05 * n_words"
    ),
    Rule(
        "passages", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    Rule("lines", "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    Rule(
        "stutter",
        "n_doubled_words > 0.25 * n_words",
        "n_doubled_words < 0.05 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule(
        "sentences",
        "n_lines >= 3 AND n_ended_lines < 0.2 * n_lines",
        "n_ended_lines > 0.8 * n_lines",
    ),
)


def measure(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the quality signals for each row.

    Characters are counted as code points, and null text is treated as empty. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words inside windows of
    ``REPEAT_WINDOW`` words that occur more than once, including the first occurrence.
    """
    tokenized = select_texts(documents).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    words = F.col("words")
    lines = F.col("lines")
    spaced_text = F.col("spaced")
    with_line_counts = tokenized.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        words,
        F.concat(F.lit(" "), F.array_join(words, " ")).alias("spaced"),
        F.size(lines).alias("n_lines"),
        F.size(F.array_distinct(lines)).alias("n_distinct_lines"),
        F.size(F.filter(lines, _has_terminal_punctuation)).alias("n_ended_lines"),
    )
    word_chars = F.length(spaced_text) - F.greatest(F.size(words), F.lit(1))
    signals = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(spaced_text, F.lit(_SYMBOL)),
        "n_letters": word_chars - F.regexp_count(spaced_text, F.lit(_NON_LETTER)),
        "n_capitals": F.regexp_count(spaced_text, F.lit(_CAPITAL)),
        "n_exclamations": F.regexp_count(spaced_text, F.lit("!")),
        "n_letterless_words": F.regexp_count(spaced_text, F.lit(_LETTERLESS_WORD)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.col("n_lines"),
        "n_dup_lines": F.col("n_lines") - F.col("n_distinct_lines"),
        "n_ended_lines": F.col("n_ended_lines"),
    }
    signal_columns = [
        signal.cast("long").alias(name) for name, signal in signals.items()
    ]
    return _with_repeat_words(
        with_line_counts.select("doc_id", "text_hash", words, *signal_columns)
    ).drop("words")


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(_SENTENCE_ENDS)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``.

    A hash prefilter rules out most documents. For the rest, windows are sorted and compared as text.
    """
    input_columns = df.columns
    words, hashes, windows, starts = (
        F.col(name) for name in ("words", "hashes", "windows", "starts")
    )

    # Each step combines two n-gram hashes into the hash of an n-gram up to twice as long.
    df, width = df.withColumn("hashes", words), 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        shifted = F.slice(hashes, shift + 1, F.size(hashes))
        df = df.withColumn(
            "hashes", F.zip_with(hashes, shifted, lambda a, b: F.xxhash64(a, b))
        )
        width = width + shift

    def build_window(start: Column) -> Column:
        passage = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(passage.alias("passage"), start.alias("start"))

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["passage"].isin(
            F.get(windows, i - 1)["passage"], F.get(windows, i + 1)["passage"]
        )

    may_have_repeats = (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(hashes)) < F.size(hashes)
    )
    all_windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    n_repeat_words = F.aggregate(
        increments, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        df.withColumn("windows", F.when(may_have_repeats, F.sort_array(all_windows)))
        .withColumn("starts", F.sort_array(F.filter(windows, is_duplicate)["start"]))
        .select(
            *input_columns, F.coalesce(n_repeat_words, F.lit(0)).alias("n_repeat_words")
        )
    )


def fit_quality_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows returned by ``measure``."""
    pattern_counts = (
        signals.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    return LabelModel.fit(
        {tuple(row[:-1]): row[-1] for row in pattern_counts}, len(rules)
    )


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``measure`` columns plus per-rule ``votes``, the posterior ``p_good``, ``base_failed`` and ``kept``.

    Each input row produces one output row, scored on its own text, even if its id is null or duplicated.
    Null and empty texts are rejected. The ``min_probability`` threshold is inclusive. Other columns are
    ignored, and empty input produces empty output.
    """
    signals = stored(measure(documents), "signals")
    votes = [rule.vote().alias(rule.name) for rule in rules]
    p_good = fit_quality_model(signals, rules).probability_column(votes)
    scored = signals.withColumns(
        {
            "votes": F.struct(*votes),
            "p_good": p_good,
            "base_failed": F.expr(UNUSABLE_CONDITION),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    rejected = (
        assess_quality(documents, rules, min_probability)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = wrapped_doc_id().eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(wrapped_text()) == F.col("text_hash")
    )
    return unwrap_documents(
        wrap_documents(documents).join(rejected, join_condition, "left_anti")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main signals, filter outcome, probability of being good, and rule votes."""
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = assess_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *signal_names, "base_failed", "kept", "p_good", "votes"
    )
