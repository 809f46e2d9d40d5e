"""Derive the trigrams that every match of a regular expression must contain.

Follows Cox, "Regular expression matching with a trigram index" (2012), using the syntax tree from
Python's ``re`` parser. Trigrams are lowercase ASCII. Unsupported constructs are assumed to match
anything, so a query can produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

# Character classes and sets of alternatives above these limits are not expanded.
_MAX_CLASS = 8
_MAX_STRINGS = 32
# Syntax that Java and Python interpret differently: \v, \0, the verbose flag and nested classes.
_UNSUPPORTED_SYNTAX = re.compile(r"\\[v0]|\(\?[a-z]*x|\[(?:\\.|[^\]\\])*(?:\[|&&)")


class Query(NamedTuple):
    """A Boolean AND or OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        trigram_sets = (
            part.trigrams() if isinstance(part, Query) else {part}
            for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def all_of(parts: Iterable[Query | str]) -> Query:
    return _flatten(True, parts)


def any_of(parts: Iterable[Query | str]) -> Query:
    parts = set(parts)
    return MATCH_ALL if MATCH_ALL in parts else _flatten(False, parts)


def derive_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# The result of analyzing a subpattern: the exact set of strings it matches, or a query they satisfy.
_MatchInfo = set[str] | Query


def _flatten(needs_all: bool, parts: Iterable[Query | str]) -> Query:
    operands = set()
    for part in parts:
        can_merge = isinstance(part, Query) and (
            part.needs_all == needs_all or len(part.parts) == 1
        )
        operands |= part.parts if can_merge else {part}
    if len(operands) == 1:
        (operand,) = operands
        return (
            operand if isinstance(operand, Query) else Query(True, frozenset(operands))
        )
    return Query(needs_all, frozenset(operands))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _concatenate(match_infos: Iterable[_MatchInfo]) -> _MatchInfo:
    completed, current = [], {""}
    for info in match_infos:
        if isinstance(info, Query):
            completed, current = [*completed, current, info], {""}
        elif len(current) * len(info) > _MAX_STRINGS:
            completed, current = [*completed, current], info
        else:
            current = {left + right for left, right in product(current, info)}
    return all_of(map(_as_query, [*completed, current])) if completed else current


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(_analyze_item(*item) for item in items)


def _analyze_item(opcode, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _characters([(opcode, argument)])
        case syntax.IN:
            return _characters(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _union_branches(
                [_analyze_sequence(branch) for branch in argument[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = *argument[:2], _analyze_sequence(
                argument[-1]
            )
            if (min_repeats, max_repeats) == (0, 1):
                return _union_branches([{""}, body])
            n_copies = min(min_repeats, 3)
            return _concatenate(
                [body] * n_copies + [MATCH_ALL] * (max_repeats > n_copies)
            )
    return MATCH_ALL


def _union_branches(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return any_of(map(_as_query, branches))


def _characters(members: list[tuple]) -> _MatchInfo:
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if high > 0x7F:
            return MATCH_ALL
        chars |= {chr(code_point).lower() for code_point in range(low, high + 1)}
    return chars if len(chars) <= _MAX_CLASS else MATCH_ALL
