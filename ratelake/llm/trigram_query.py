"""Compile a regular expression into a Boolean trigram query that every match must satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8
bytes with ASCII letters lowercased, so one index supports patterns regardless of case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as node
from re import _parser

# Caps the cross product of exact strings. This reduces selectivity but never drops a match.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND of `terms` if `needs_all` is set, otherwise an OR. Terms are trigrams or queries."""

    needs_all: bool
    terms: tuple["Query | bytes", ...]


Term = Query | bytes
ExactStrings = set[bytes]


def trigram_query(pattern: str) -> Term | None:
    """Return the trigram query for `pattern` under `re.ASCII`, or None if none can be derived."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII))[1]


def trigrams_of(term: Term) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {term}
        if isinstance(term, bytes)
        else set().union(*map(trigrams_of, term.terms))
    )


def _combine_terms(needs_all: bool, terms: Iterable[Term | None]) -> Term | None:
    unique_terms = dict.fromkeys(terms)
    constraints = tuple(term for term in unique_terms if term is not None)
    if not constraints or (None in unique_terms and not needs_all):
        return None
    return constraints[0] if len(constraints) == 1 else Query(needs_all, constraints)


def _exact_strings_query(exact_strings: ExactStrings) -> Term | None:
    def build_literal_query(literal: bytes) -> Term | None:
        return _combine_terms(
            True, (literal[i : i + 3] for i in range(len(literal) - 2))
        )

    return _combine_terms(False, map(build_literal_query, sorted(exact_strings)))


def _analyze_sequence(
    items: Iterable[tuple],
) -> tuple[ExactStrings | None, Term | None]:
    """Return the exact strings that parsed items match (None if too many) and their query."""
    current_strings, required = {b""}, []
    for opcode, value in items:
        exact_strings, query = _analyze_item(opcode, value)
        if (
            exact_strings
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                head + tail for head in current_strings for tail in exact_strings
            }
        else:
            required += [_exact_strings_query(current_strings), query]
            current_strings = exact_strings or {b""}
    return None if required else current_strings, _combine_terms(
        True, [*required, _exact_strings_query(current_strings)]
    )


def _analyze_item(
    opcode: int, value: object
) -> tuple[ExactStrings | None, Term | None]:
    match opcode, value:
        case node.LITERAL, code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}, None
        case node.IN, members if all(
            member_op == node.LITERAL for member_op, _ in members
        ):
            return _analyze_item(node.BRANCH, (None, [[member] for member in members]))
        case node.BRANCH, (_, branches):
            exact_strings, queries = zip(*map(_analyze_sequence, branches))
            return (
                set().union(*exact_strings) if all(exact_strings) else None
            ), _combine_terms(False, queries)
        case node.SUBPATTERN, (_, added_flags, _, items) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(items)
        case node.MAX_REPEAT | node.MIN_REPEAT | node.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            items,
        ):
            exact_strings, query = _analyze_sequence(items)
            is_optional = exact_strings and (min_count, max_count) == (0, 1)
            return exact_strings | {b""} if is_optional else None, (
                query if min_count else None
            )
        case node.AT | node.ASSERT | node.ASSERT_NOT, _:
            return {b""}, None
    return None, None
