"""Compile search expressions such as ``(beli OR borong) saham NOT "rt @"`` to Spark predicates.

Words and quoted phrases match as case-insensitive substrings, even inside a word. Operator
precedence is ``NOT``, then ``AND`` (implicit between adjacent terms), then ``OR``. Parentheses
group terms. Operators must be uppercase. Escape a quote inside a phrase by doubling it.
"""

import re
from collections.abc import Callable, Sequence
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower

MAX_DEPTH = 50

_TOKEN = re.compile(r'"(?:[^"]|"")*+"|[()"]|[^\s()"]+')
_END = ""


class SearchError(ValueError):
    """Raised when a search expression is malformed."""


class Operation(NamedTuple):
    operator: str
    operands: tuple["Operation | str", ...]


class _SearchParser:
    def __init__(self, expression: str):
        self._expression = expression
        tokens = [(match[0], match.start()) for match in _TOKEN.finditer(expression)]
        self._ahead = [(_END, len(expression)), *reversed(tokens)]

    def _error(self, expected: str) -> SearchError:
        position = self._ahead[-1][1] + 1
        return SearchError(
            f"expected {expected} at character {position} of {self._expression!r}"
        )

    def _skip(self, token: str) -> bool:
        return self._ahead[-1][0] == token and bool(self._ahead.pop())

    def alternatives(self, end_token: str, depth: int) -> Operation | str:
        operands = [self._conjunction(depth)]
        while self._skip("OR"):
            operands.append(self._conjunction(depth))
        if not self._skip(end_token):
            raise self._error("a closing bracket" if end_token else "the end")
        return Operation("OR", tuple(operands)) if operands[1:] else operands[0]

    def _conjunction(self, depth: int) -> Operation | str:
        operands = [self._operand(depth)]
        while self._skip("AND") or self._ahead[-1][0] not in ("OR", ")", _END):
            operands.append(self._operand(depth))
        return Operation("AND", tuple(operands)) if operands[1:] else operands[0]

    def _operand(self, depth: int) -> Operation | str:
        if depth > MAX_DEPTH:
            raise self._error(f"at most {MAX_DEPTH} levels")
        if self._skip("NOT"):
            return Operation("NOT", (self._operand(depth + 1),))
        if self._skip("("):
            return self.alternatives(")", depth + 1)
        token = self._ahead[-1][0]
        if token in ("AND", "OR", ")", '"', '""', _END):
            raise self._error("a word or a phrase in closed quotes")
        self._ahead.pop()
        return token[1:-1].replace('""', '"') if token.startswith('"') else token


def parse_search(expression: str) -> Operation | str:
    """Parse into a syntax tree with words and phrases as leaves, or raise ``SearchError``."""
    return _SearchParser(expression).alternatives(_END, 0)


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], cols: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree so the expression stays shallow with thousands of operands."""
    if len(cols) == 1:
        return cols[0]
    mid = len(cols) // 2
    return combine(
        _reduce_balanced(combine, cols[:mid]), _reduce_balanced(combine, cols[mid:])
    )


def matches_search(text: Column, expression: str) -> Column:
    """Return whether the text matches the expression; null for null text, even under ``NOT``."""
    lowered = lower(text)

    def build_predicate(node: Operation | str) -> Column:
        if isinstance(node, str):
            return lowered.contains(lower(lit(node)))
        predicates = [build_predicate(operand) for operand in node.operands]
        if node.operator == "NOT":
            return ~predicates[0]
        return _reduce_balanced(and_ if node.operator == "AND" else or_, predicates)

    return build_predicate(parse_search(expression))
