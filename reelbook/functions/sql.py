"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[str]:
    """Convert ``name="expression"`` arguments to aliased strings for ``selectExpr``, which minimizes JVM calls."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` arguments to aliased columns for ``select`` or ``agg``."""
    return list(map(F.expr, aliased_exprs(**expressions)))


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def full_match(text: str, pattern: str) -> str:
    """Build a full-string regex predicate. Unlike ``$``, the end anchor does not match before a trailing newline."""
    return f"({text} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"
