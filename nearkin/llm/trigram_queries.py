"""Trigram prefilters: the trigrams that a text must contain to match a regular expression (Cox, 2012).

A query is in disjunctive normal form: a set of alternatives, each a set of trigrams. A matching text contains all
trigrams of at least one alternative. Trigrams are three lowercase ASCII characters. Unsupported syntax is treated
as matching anything, so a query can produce false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _constants as op
from re import _parser

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
# Maximum number of literal expansions or query alternatives to track.
MAX_ALTERNATIVES = 32
REPEAT_OPCODES = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)
# Java and Python differ on nested and intersected classes, vertical whitespace, numeric escapes and comment mode.
DIALECT_DIFFERENCES = re.compile(
    r"\[\^?\]?(?:[^\]\\]|\\.)*\[|&&|\\[v0-9]|\(\?[a-zA-Z]*x"
)


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regular expression, or return ``MATCH_ALL`` if it has no required trigrams."""
    if DIALECT_DIFFERENCES.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(_parser.parse(pattern, re.ASCII))
    except (re.error, ValueError):
        return MATCH_ALL


def _sequence_query(nodes: Sequence) -> Query:
    """Expand runs of regex nodes into small sets of literals, and require one literal from each run."""
    query, literals = MATCH_ALL, {""}
    for node in nodes:
        node_literals = _spellings([node])
        if (
            node_literals is not None
            and len(literals) * len(node_literals) <= MAX_ALTERNATIVES
        ):
            literals = {
                prefix + suffix for prefix in literals for suffix in node_literals
            }
        else:
            query, literals = _and_queries(
                query, _any_of_query(literals)
            ), node_literals or {""}
            if node_literals is None:
                query = _and_queries(query, _inner_query(*node))
    return _and_queries(query, _any_of_query(literals))


def _inner_query(opcode, args) -> Query:
    """Build the query for a single node that matches too many strings to enumerate."""
    if opcode is op.BRANCH:
        return _simplify_query(
            trigrams for branch in args[1] for trigrams in _sequence_query(branch)
        )
    if opcode is op.SUBPATTERN and not args[1] & re.UNICODE:
        return _sequence_query(args[3])
    if opcode in REPEAT_OPCODES:
        return _sequence_query(list(args[2]) * min(args[0], 3))
    return MATCH_ALL


def _spellings(nodes: Sequence) -> set[str] | None:
    """Return every string that the node sequence matches, lowercased, or None unless they form a small ASCII set."""
    literals = {""}
    for opcode, args in nodes:
        if opcode is op.LITERAL or opcode is op.RANGE:
            low, high = (args, args) if opcode is op.LITERAL else args
            node_literals = (
                {chr(code).lower() for code in range(low, high + 1)}
                if high < 128
                else None
            )
        elif opcode is op.IN:
            node_literals = _union([member] for member in args)
        elif opcode is op.BRANCH:
            node_literals = _union(args[1])
        elif opcode is op.SUBPATTERN and not args[1] & re.UNICODE:
            node_literals = _spellings(args[3])
        elif opcode in REPEAT_OPCODES and args[1] <= 3:
            node_literals = _union(
                list(args[2]) * count for count in range(args[0], args[1] + 1)
            )
        else:
            node_literals = (
                {""} if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT) else None
            )
        if (
            node_literals is None
            or len(literals) * len(node_literals) > MAX_ALTERNATIVES
        ):
            return None
        literals = {prefix + suffix for prefix in literals for suffix in node_literals}
    return literals


def _union(branches: Iterable[Sequence]) -> set[str] | None:
    branch_literals = [_spellings(branch) for branch in branches]
    return None if None in branch_literals else set().union(*branch_literals)


def _any_of_query(literals: Iterable[str]) -> Query:
    return _simplify_query(
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in literals
    )


def _and_queries(left: Query, right: Query) -> Query:
    """Return the conjunction of two queries, or just ``left`` if the result would have too many alternatives."""
    product = _simplify_query(
        left_trigrams | right_trigrams
        for left_trigrams in left
        for right_trigrams in right
    )
    return product if len(product) <= MAX_ALTERNATIVES or left == MATCH_ALL else left


def _simplify_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Deduplicate the alternatives and drop any that is a strict superset of another."""
    distinct = set(alternatives)
    return frozenset(
        trigrams
        for trigrams in distinct
        if not any(other < trigrams for other in distinct)
    )
