"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII.
Unsupported regex constructs add no constraints, so a query may produce false positives but never false
negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import TypeVar

T = TypeVar("T")

# Limit on the number of alternatives to expand; exceeding it only makes the query less selective.
_MAX_EXPANSIONS = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and nested queries. A query with no terms matches every text."""

    needs_all: bool = True
    terms: tuple[str | TrigramQuery, ...] = ()

    @classmethod
    def of(cls, pattern: str) -> TrigramQuery:
        """Build a query from a regex written in the syntax common to Python and Java."""
        return _build_sequence_query(syntax.parse(pattern))

    def __bool__(self) -> bool:
        return bool(self.terms)

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *[
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            ]
        )

    def evaluate(
        self,
        postings: Callable[[str], T],
        intersect: Callable[[T, T], T] = operator.and_,
        union: Callable[[T, T], T] = operator.or_,
    ) -> T:
        """Evaluate the query by combining its trigrams' postings. The query must have at least one term."""
        values = [
            (
                postings(t)
                if isinstance(t, str)
                else t.evaluate(postings, intersect, union)
            )
            for t in self.terms
        ]
        return reduce(intersect if self.needs_all else union, values)


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, tuple(dict.fromkeys(filter(None, terms))))


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(False, tuple(queries)) if all(queries) else TrigramQuery()


def _contains_one_of(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        text
        for text in sorted(strings)
        if not any(other in text for other in strings - {text})
    ]
    return _any_of(
        [
            _all_of(text[start : start + 3] for start in range(len(text) - 2))
            for text in minimal_strings
        ]
    )


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_alternatives(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _cross_concat({""}, set().union(*alternatives))
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, [_spellings(*node) for node in nodes], {""})


def _spellings(opcode, operand) -> set[str] | None:
    """Expand a regex node to the lowercase strings it matches, or None if unsupported or there are too many."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.RANGE and operand[1] < 128:
        return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
    if opcode is syntax.IN:
        return _union_alternatives([_spellings(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _union_alternatives([_expand_sequence(branch) for branch in operand[1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode in _REPEAT_OPCODES and operand[1] <= _MAX_EXPANSIONS:
        min_reps = operand[0]
        max_reps = operand[1]
        body = _expand_sequence(operand[2])
        return _union_alternatives(
            [
                reduce(_cross_concat, [body] * n, {""})
                for n in range(min_reps, max_reps + 1)
            ]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return None


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build a query requiring one expansion of each run of expandable nodes, recursing into the other nodes."""
    clauses, run = [], {""}
    for opcode, operand in nodes:
        expansions = _spellings(opcode, operand)
        if extended_run := _cross_concat(run, expansions):
            run = extended_run
            continue
        clauses.append(_contains_one_of(run))
        run = expansions or {""}
        if opcode is syntax.SUBPATTERN or (
            opcode in _REPEAT_OPCODES and operand[0] > 0
        ):
            clauses.append(_build_sequence_query(operand[-1]))
        elif opcode is syntax.BRANCH:
            clauses.append(
                _any_of([_build_sequence_query(branch) for branch in operand[1]])
            )
    return _all_of([*clauses, _contains_one_of(run)])
